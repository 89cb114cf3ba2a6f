"""DataFrame -> DataFrame operators of the detection pipeline."""
