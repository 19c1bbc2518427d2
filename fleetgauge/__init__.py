"""fleetgauge: fleet-wide CI build-machine telemetry on Spark.

Turns raw probe output, runner-activity polls and per-job capture CSVs into
typed CPU, memory, load and swap time series; detects job boundaries; keeps a
job catalog and a sample archive; produces chart-ready rows and JSON
documents; and reports which jobs were short of CPU or memory.
"""

__version__ = "0.1.0"
