"""Model training, persistence, scoring and selection.

Trees, dense networks and logistic regression use Spark ML. Kernel machines, which it lacks, are trained in passes over
partitioned data, with each task returning only partial sums. ``stages`` provides fitted stages for Spark ML pipelines.
"""
