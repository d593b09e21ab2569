"""Generic DataFrame -> DataFrame operators used by the gene and sample jobs."""
