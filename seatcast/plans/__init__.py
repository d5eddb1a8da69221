"""The election workflow: DataFrame transformations and the jobs that read and write their data."""
