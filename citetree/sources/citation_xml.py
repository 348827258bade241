"""Gzipped citation XML: one row per record element, read with a fixed schema.

``FAILFAST`` makes a malformed record fail the job: in the default permissive
mode the XML reader can silently lose every record after an unclosed tag.
``ignoreSurroundingSpaces`` is off so ids keep their exact bytes (a padded
descriptor id must stay unknown, not be silently repaired). Gzip cannot be
split, so scan parallelism comes from the number of files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citetree.schemas import CITATION_XML, CITATION_XML_HEADINGS

# Element names of the delivered citation XML: each record element sits inside
# one set element per file.
ROW_TAG = "PubmedArticle"
ROOT_TAG = "PubmedArticleSet"


def read_citation_xml(spark: SparkSession, path: str | list[str], full: bool = False) -> DataFrame:
    """Scan citation XML files (a glob, a folder or a list of files).

    ``full`` also parses heading names and qualifiers. Adds ``source_path``,
    the file each record came from.
    """
    reader = (
        spark.read.format("xml")
        .schema(CITATION_XML if full else CITATION_XML_HEADINGS)
        .option("rowTag", ROW_TAG)
        .option("mode", "FAILFAST")
        .option("ignoreSurroundingSpaces", "false")
    )
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths).select("*", F.col("_metadata.file_path").alias("source_path"))


def xml_records(xml: DataFrame, full: bool = False) -> DataFrame:
    """Flatten the XML shape to record columns ``pmid, pmid_version, headings,
    source_path``; heading structs carry ``descriptor, major_topic`` (plus
    ``descriptor_name`` and ``qualifiers`` when ``full``)."""
    mc = F.col("MedlineCitation")

    def heading(h):
        fields = [
            h["DescriptorName"]["_UI"].alias("descriptor"),
            h["DescriptorName"]["_MajorTopicYN"].alias("major_topic"),
        ]
        if full:
            fields.insert(1, h["DescriptorName"]["_VALUE"].alias("descriptor_name"))
            fields.append(
                F.transform(
                    h["QualifierName"],
                    lambda q: F.struct(
                        q["_UI"].alias("qualifier"),
                        q["_VALUE"].alias("qualifier_name"),
                        q["_MajorTopicYN"].alias("major_topic"),
                    ),
                ).alias("qualifiers")
            )
        return F.struct(*fields)

    return xml.select(
        mc["PMID"]["_VALUE"].alias("pmid"),
        mc["PMID"]["_Version"].alias("pmid_version"),
        F.transform(mc["MeshHeadingList"]["MeshHeading"], heading).alias("headings"),
        "source_path",
    )


def read_citations(spark: SparkSession, path: str | list[str], full: bool = False) -> DataFrame:
    """Citation records from XML with ``pmid, pmid_version, headings, source_path``."""
    return xml_records(read_citation_xml(spark, path, full), full)


def canonical_path(path: str) -> str:
    """One spelling per file: Spark's file index writes local files as
    ``file:///x`` and the ``_metadata`` column as ``file:/x``."""
    return re.sub(r"^file:/+", "file:/", path)


def list_input_files(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Paths of the files a citation glob resolves to (the file index Spark builds)."""
    return sorted(canonical_path(p) for p in read_citation_xml(spark, path).inputFiles())
