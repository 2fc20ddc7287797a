"""platescope: droplet digital PCR plate analytics on Spark.

Reads two-channel plate exports (FAM = target gene, HEX = reference gene),
pairs each well's channels, flags outlying replicates and low droplet counts,
pools replicates per sample, subtracts each export's negative-control
background and reports ratios on the conversion scale, for any number of
plates in one distributed job.

Layout:
    functions/  Column -> Column helpers (parsing, ratios, rounding, time)
    sources/    table readers, landing, workbook ingest, stored tables
    operators/  DataFrame -> DataFrame analysis steps
    plans/      end-to-end jobs that read the tables, one per query
    streaming/  Structured Streaming versions of the landing jobs
"""

from platescope.config import AnalysisParams, BASIC, CORRECTED

__all__ = ["AnalysisParams", "BASIC", "CORRECTED"]
