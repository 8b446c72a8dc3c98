"""Schemas, kinds and edge-type vocabulary of the biomedical graph."""

from pyspark.sql import types as T

# Node kinds that become graph labels as they are; every other kind is "Other".
KNOWN_LABELS = ("Disease", "Gene", "Compound", "Anatomy")
OTHER_LABEL = "Other"

# Id prefix of compound nodes, as used by the raw-edge counts.
COMPOUND_PREFIX = "Compound::"

# Edge codes used by the queries.
TREATS, PALLIATES = "CtD", "CpD"
DRUG_CODES = (TREATS, PALLIATES)                 # compound -> disease
GENE_HIT_CODES = ("CbG", "CuG", "CdG")           # compound binds / up / down gene
DISEASE_GENE_CODES = ("DuG", "DdG", "DaG")       # disease up / down / associates gene
LOCALIZES = "DlA"                                # disease -> anatomy
ANATOMY_UP, ANATOMY_DOWN = "AuG", "AdG"          # anatomy up / down gene
COMPOUND_UP, COMPOUND_DOWN = "CuG", "CdG"        # compound up / down gene
PROFILE_CODES = DRUG_CODES + (LOCALIZES,) + DISEASE_GENE_CODES

NODE_LINE_COLUMNS = ["id", "name", "kind", "release", "file_id", "line_no", "loaded_at"]
EDGE_LINE_COLUMNS = ["source", "metaedge", "target", "release", "file_id", "line_no", "loaded_at"]

NEIGHBOR = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("relation", T.StringType()),
])
ANATOMY_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("disease_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("drugs", T.ArrayType(NEIGHBOR)),
    T.StructField("genes", T.ArrayType(NEIGHBOR)),
    T.StructField("anatomies", T.ArrayType(ANATOMY_ENTRY)),
])
