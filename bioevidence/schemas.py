"""Declared schemas, labels and default parameters of the evidence tables.

The schemas describe the landed tables as they arrive (bioactivity records with numbers as
text, nested API responses).  Landing and fetch times are UTC wall-clock times without a
zone (``TIMESTAMP_NTZ``), so no session time zone ever shifts them.  Declaring the schemas
lets streaming reads skip inference and keeps column types stable between landings.
"""

from __future__ import annotations

from pyspark.sql import types as T

LIGAND_EFFICIENCY = T.StructType(
    [
        T.StructField("bei", T.StringType()),
        T.StructField("le", T.StringType()),
        T.StructField("lle", T.StringType()),
        T.StructField("sei", T.StringType()),
    ]
)

# One landed bioactivity record; numbers arrive as text, as in a CSV landing.
ACTIVITY = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("assay_chembl_id", T.StringType()),
        T.StructField("assay_description", T.StringType()),
        T.StructField("assay_type", T.StringType()),
        T.StructField("target_chembl_id", T.StringType()),
        T.StructField("target_pref_name", T.StringType()),
        T.StructField("target_organism", T.StringType()),
        T.StructField("molecule_chembl_id", T.StringType()),
        T.StructField("parent_molecule_chembl_id", T.StringType()),
        T.StructField("molecule_pref_name", T.StringType()),
        T.StructField("canonical_smiles", T.StringType()),
        T.StructField("standard_type", T.StringType()),
        T.StructField("standard_relation", T.StringType()),
        T.StructField("standard_value", T.StringType()),
        T.StructField("standard_units", T.StringType()),
        T.StructField("standard_flag", T.IntegerType()),
        T.StructField("pchembl_value", T.StringType()),
        T.StructField("data_validity_comment", T.StringType()),
        T.StructField("potential_duplicate", T.IntegerType()),
        T.StructField("document_chembl_id", T.StringType()),
        T.StructField("document_journal", T.StringType()),
        T.StructField("document_year", T.StringType()),
        T.StructField("src_id", T.IntegerType()),
        T.StructField("ligand_efficiency", LIGAND_EFFICIENCY),
        T.StructField("activity_properties", T.ArrayType(T.StringType())),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]

PANEL = T.StructType(
    [
        T.StructField("diana_objetivo", T.StringType()),
        T.StructField("target_chembl_id", T.StringType()),
        T.StructField("ensembl_id", T.StringType()),
        T.StructField("panel_pos", T.IntegerType()),
    ]
)

_SCORE_ENTRY = T.ArrayType(
    T.StructType([T.StructField("id", T.StringType()), T.StructField("score", T.DoubleType())])
)

# One landed page of a disease's associated-targets response.
ASSOCIATION_PAGE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_disease_id", T.StringType()),
        T.StructField("page_index", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField(
                        "data",
                        T.StructType(
                            [
                                T.StructField(
                                    "disease",
                                    T.StructType(
                                        [
                                            T.StructField("id", T.StringType()),
                                            T.StructField("name", T.StringType()),
                                            T.StructField(
                                                "associatedTargets",
                                                T.StructType(
                                                    [
                                                        T.StructField("count", T.LongType()),
                                                        T.StructField(
                                                            "rows",
                                                            T.ArrayType(
                                                                T.StructType(
                                                                    [
                                                                        T.StructField("score", T.DoubleType()),
                                                                        T.StructField(
                                                                            "target",
                                                                            T.StructType(
                                                                                [
                                                                                    T.StructField("id", T.StringType()),
                                                                                    T.StructField("approvedSymbol", T.StringType()),
                                                                                    T.StructField("approvedName", T.StringType()),
                                                                                    T.StructField(
                                                                                        "targetClass",
                                                                                        T.ArrayType(
                                                                                            T.StructType([T.StructField("label", T.StringType())])
                                                                                        ),
                                                                                    ),
                                                                                ]
                                                                            ),
                                                                        ),
                                                                        T.StructField("datatypeScores", _SCORE_ENTRY),
                                                                        T.StructField("datasourceScores", _SCORE_ENTRY),
                                                                    ]
                                                                )
                                                            ),
                                                        ),
                                                    ]
                                                ),
                                            ),
                                        ]
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)

# One landed known-drugs response for a requested target.
DRUG_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_target_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField(
                        "data",
                        T.StructType(
                            [
                                T.StructField(
                                    "target",
                                    T.StructType(
                                        [
                                            T.StructField(
                                                "knownDrugs",
                                                T.StructType(
                                                    [
                                                        T.StructField("count", T.LongType()),
                                                        T.StructField(
                                                            "rows",
                                                            T.ArrayType(
                                                                T.StructType(
                                                                    [
                                                                        T.StructField(
                                                                            "drug",
                                                                            T.StructType(
                                                                                [
                                                                                    T.StructField("id", T.StringType()),
                                                                                    T.StructField("name", T.StringType()),
                                                                                    T.StructField("drugType", T.StringType()),
                                                                                    T.StructField("maximumClinicalTrialPhase", T.DoubleType()),
                                                                                ]
                                                                            ),
                                                                        ),
                                                                        T.StructField("phase", T.DoubleType()),
                                                                        T.StructField("status", T.StringType()),
                                                                    ]
                                                                )
                                                            ),
                                                        ),
                                                    ]
                                                ),
                                            )
                                        ]
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)

# Silver layer: the eight published columns.
SILVER_COLUMNS = [
    "diana_objetivo",
    "id_farmaco",
    "nombre",
    "ic50_nm",
    "pchembl",
    "anio",
    "smiles",
    "nivel_potencia",
]

# Activity selection: the measurement type and unit the silver layer accepts.
SELECTED_TYPE = "IC50"
SELECTED_UNITS = "nM"

# Sentinel name of a molecule without a preferred name.
NO_NAME = "Sin nombre"

# Potency tiers of the silver layer, by pChEMBL threshold.
TIER_VERY_HIGH = "Muy Alta"
TIER_MEDIUM = "Media"
TIER_LOW = "Baja"
TIERS = [TIER_VERY_HIGH, TIER_MEDIUM, TIER_LOW]
VERY_HIGH_MIN = 7.0
MEDIUM_MIN = 5.0

# Evidence categories of the target landscape, in the order they are tested.
CATEGORY_GENETIC = "🟢 High Genetic Support (Emerging)"
CATEGORY_CLINICAL = "🔴 Clinically Exploited (Low Genetics)"
CATEGORY_LITERATURE = "🟡 Literature-Driven Target"
CATEGORY_INVESTIGATION = "⚪ Under Investigation"

# Label used when a target has no class, or a drug record has no status.
UNKNOWN = "Unknown"

# Default disease of the single-disease jobs and the panel evidence lookup.
DEFAULT_DISEASE = "MONDO_9004000"
# Default gene of the single-gene activity sample.
DEFAULT_GENE = "krva"

# How control characters are written inside a Python literal.
LITERAL_ESCAPES = {chr(c): repr(chr(c))[1:-1] for c in [*range(0x20), *range(0x7F, 0xA0)]}
