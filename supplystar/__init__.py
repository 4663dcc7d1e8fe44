"""Supply-chain order warehouse on Spark: typed staging, core and mart layers, quality checks."""
