"""tessera: Spark-native data work for text and image classification.

The package turns labeled review, image and photo tables into profiled,
cleaned, encoded and split training sets, trains MLlib classifiers, scores
tables and file streams, and evaluates models with confusion matrices,
per-class reports and ROC curves.

Layout:
    sources    schema-checked readers and ingest jobs for the raw tables
    functions  Column -> Column building blocks (text, decisions, names, pixels)
    operators  DataFrame -> DataFrame operators (vocabulary, metrics, splits, ...)
    plans      end-to-end jobs taking (spark, data_dir)
    streaming  Structured Streaming jobs over arriving uploads and reviews
"""

__version__ = "0.1.0"
