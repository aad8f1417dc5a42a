"""Training, tuning and evaluation of tree ensembles with Spark MLlib."""
