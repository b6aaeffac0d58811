"""capstan: Spark jobs for exploring and preparing image-caption corpora.

The package is organised by role:

- ``capstan.sources``    readers and writers: corpus layouts, the assignments CSV,
                         the label dictionary and plain tables.
- ``capstan.functions``  column expressions and small per-row helpers (hash keys,
                         slugs, token padding, crop geometry, vector distances, PNG).
- ``capstan.operators``  DataFrame -> DataFrame operators (captions, sampling,
                         validation, clustering, reports, prompts, renders, images,
                         model inference).
- ``capstan.plans``      composed jobs, and one function per named job that reads
                         its input tables from a folder.
- ``capstan.streaming``  Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
