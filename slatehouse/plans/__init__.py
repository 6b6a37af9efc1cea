"""Batch jobs, organized into one package per subject area.

Each package's modules contain its logic, which operates on DataFrames or a warehouse. Its
``queries`` module exposes each job as ``job(spark, data_dir)``, and its ``sql`` folder specifies
the expected results.
"""
