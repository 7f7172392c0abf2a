"""Schemas for the input tables and the intermediate tables passed between pipeline stages."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lapsewatch.study import LABEL, MODEL_INPUTS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _change_log_schema(id_column: str, table_schema: StructType) -> StructType:
    metadata_schema = schema(
        **{id_column: LONG}, changed_at=TIMESTAMP, change_type=TEXT
    )
    return StructType(metadata_schema.fields + table_schema.fields)


PATIENTS = schema(patient_id=TEXT, age=INT, chronic_flag=INT, gender_proxy=INT)
PRESCRIPTIONS = schema(
    rx_id=TEXT, patient_id=TEXT, drug_class=TEXT, rx_start_date=DATE, days_supply=INT
)
REFILLS = schema(
    refill_id=TEXT,
    rx_id=TEXT,
    patient_id=TEXT,
    drug_class=TEXT,
    fill_date=DATE,
    days_supply=INT,
    fill_number=INT,
    refill_gap_days=INT,
    overlap_days=INT,
)
SCORECARD_TERM = schema(feature=TEXT, center=DOUBLE, spread=DOUBLE, weight=DOUBLE)

INPUT_TABLES = {
    "patients": PATIENTS,
    "prescriptions": PRESCRIPTIONS,
    "refills": REFILLS,
    "claims": schema(
        claim_no=LONG,
        rx_id=TEXT,
        fill_date=DATE,
        days_supply=INT,
        received_at=TIMESTAMP,
    ),
    "refill_lines": schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "refill_changes": _change_log_schema("change_id", REFILLS),
    "patient_updates": _change_log_schema("update_id", PATIENTS),
    "score_log": schema(
        score_id=LONG,
        model_name=TEXT,
        patient_id=TEXT,
        scored_on=DATE,
        score=DOUBLE,
        outcome=INT,
    ),
    "scorecards": schema(
        scorecard=TEXT, intercept=DOUBLE, terms=ArrayType(SCORECARD_TERM)
    ),
    "hospital_stays": schema(
        stay_id=LONG, patient_id=TEXT, first_day=DATE, last_day=DATE
    ),
}

FEATURES = schema(
    patient_id=TEXT,
    age=INT,
    chronic_flag=INT,
    gender_proxy=INT,
    avg_refill_gap_days=DOUBLE,
    refill_gap_std=DOUBLE,
    max_refill_gap_days=INT,
    overlap_days=LONG,
    num_fills=LONG,
    num_prescriptions=LONG,
    avg_days_supply=DOUBLE,
    num_drug_classes=LONG,
    switch_count=LONG,
    prior_pdc=DOUBLE,
    prior_mpr=DOUBLE,
    non_adherent_90d=INT,
)
MODEL_ROWS = StructType(
    [FEATURES[name] for name in ("patient_id", *MODEL_INPUTS, LABEL)]
)
