"""locusflow: Spark jobs that turn raw gene-nomenclature files and laboratory-sample
change logs into clean, checked and versioned tables.

Subpackages:

* ``functions`` - column expressions (list splitting, strict parsing, orderings).
* ``operators`` - generic ``DataFrame -> DataFrame`` building blocks (de-duplication,
  type-2 history, data-quality rules, profiling, connected components, id assignment).
* ``sources`` - readers and writers for landed files and published tables.
* ``plans`` - the gene, sample and assembly jobs composed from the above.
* ``streaming`` - Structured Streaming versions of the sample jobs.
"""

__version__ = "0.1.0"
