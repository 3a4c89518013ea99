"""folio: Spark jobs for digitised newspaper and book collections.

The library turns raw collection inputs into analysis-ready tables:

* ``folio.operators.ocr`` classifies XML page files and extracts one row of OCR
  quality metrics per ALTO page, together with a census of the corpus.
* ``folio.operators.books`` matches a nested book catalogue to its per-volume
  text files and derives stored volume records and checks.
* ``folio.operators.distributions`` computes histograms and kernel density
  curves of accuracy, word counts and word proportions.
* ``folio.sources`` reads file trees, JSON catalogues and CSV exports;
  ``folio.sources.sinks`` writes Parquet datasets and bucketed tables.
* ``folio.plans`` wires the operators into whole jobs over a folder of tables.
* ``folio.streaming`` runs the same work continuously over arriving files.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function
built from Spark's own expressions, so Catalyst plans, prunes and pipelines it.
"""

__all__ = ["schemas"]
