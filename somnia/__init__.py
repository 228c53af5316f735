"""somnia: Spark-native analytics for multi-subject wearable sleep studies.

Raw wrist-accelerometer readings become normalised, pooled 30 s epochs and
model-ready context windows; lab stage scoring, actigraphy exports, a
third-party toolbox and the study's own model are aligned on one dense
timeline; state sequences are smoothed and segmented; and nightly sleep
measures, classification metrics, method-agreement statistics and subgroup
reports are computed with DataFrame operations that Catalyst plans.

Every operator takes and returns DataFrames.  The subject is a partition
key, never a driver-side loop.
"""

__version__ = "0.1.0"
