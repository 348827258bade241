"""Fixed schemas of every input, intermediate and output relation.

Readers never infer a schema: inference costs a pass over the data and gives
different shapes when, for example, no record has two headings.
"""

from pyspark.sql import types as T

QUALIFIER = T.StructType(
    [
        T.StructField("qualifier", T.StringType()),
        T.StructField("qualifier_name", T.StringType()),
        T.StructField("major_topic", T.StringType()),
    ]
)

HEADING = T.StructType(
    [
        T.StructField("descriptor", T.StringType()),
        T.StructField("descriptor_name", T.StringType()),
        T.StructField("major_topic", T.StringType()),
        T.StructField("qualifiers", T.ArrayType(QUALIFIER)),
    ]
)

# The citation record as a table (one row per delivered record element).
CITATIONS = T.StructType(
    [
        T.StructField("pmid", T.LongType()),
        T.StructField("pmid_version", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_pos", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("date_revised", T.DateType()),
        T.StructField("pub_year", T.IntegerType()),
        T.StructField("journal", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("headings", T.ArrayType(HEADING)),
    ]
)

CITATION_DELETES = T.StructType(
    [
        T.StructField("pmid", T.LongType()),
        T.StructField("pmid_version", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Fields of one vocabulary line as delivered (headerless CSV). ``extra`` is a
# fourth field that a few lines carry and that no job uses.
VOCABULARY_FIELDS = T.StructType(
    [
        T.StructField("descriptor", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tree_number", T.StringType()),
        T.StructField("extra", T.StringType()),
    ]
)

VOCABULARY = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tree_number", T.StringType()),
    ]
)

# Citation XML as delivered: one element per record, attributes as ``_Name``
# and element text as ``_VALUE``. Only the leaves the jobs use are declared, so
# the XML parser materialises nothing else.
_XML_DESCRIPTOR = T.StructType(
    [
        T.StructField("_UI", T.StringType()),
        T.StructField("_MajorTopicYN", T.StringType()),
        T.StructField("_VALUE", T.StringType()),
    ]
)
_XML_QUALIFIER = _XML_DESCRIPTOR
_XML_HEADING = T.StructType(
    [
        T.StructField("DescriptorName", _XML_DESCRIPTOR),
        T.StructField("QualifierName", T.ArrayType(_XML_QUALIFIER)),
    ]
)
CITATION_XML = T.StructType(
    [
        T.StructField(
            "MedlineCitation",
            T.StructType(
                [
                    T.StructField(
                        "PMID",
                        T.StructType(
                            [
                                T.StructField("_VALUE", T.LongType()),
                                T.StructField("_Version", T.IntegerType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "MeshHeadingList",
                        T.StructType([T.StructField("MeshHeading", T.ArrayType(_XML_HEADING))]),
                    ),
                ]
            ),
        )
    ]
)

# Narrow variant for annotation: XML has no nested column pruning, so jobs that
# only need ids and flags declare only those leaves.
_XML_HEADING_NARROW = T.StructType(
    [
        T.StructField(
            "DescriptorName",
            T.StructType(
                [
                    T.StructField("_UI", T.StringType()),
                    T.StructField("_MajorTopicYN", T.StringType()),
                ]
            ),
        )
    ]
)
CITATION_XML_HEADINGS = T.StructType(
    [
        T.StructField(
            "MedlineCitation",
            T.StructType(
                [
                    T.StructField(
                        "PMID",
                        T.StructType(
                            [
                                T.StructField("_VALUE", T.LongType()),
                                T.StructField("_Version", T.IntegerType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "MeshHeadingList",
                        T.StructType([T.StructField("MeshHeading", T.ArrayType(_XML_HEADING_NARROW))]),
                    ),
                ]
            ),
        )
    ]
)

ANNOTATIONS = T.StructType(
    [
        T.StructField("pmid", T.LongType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("major_topic", T.StringType()),
        T.StructField("tree_number", T.StringType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("tree_number", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("citation_count", T.LongType()),
    ]
)
