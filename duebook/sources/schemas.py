"""Declared schemas for all source tables."""

_OBJECT_ATTRIBUTES_SCHEMA = """
    object_id STRING, coll_id STRING, coll_type STRING, meta_key STRING, meta_value STRING, stamp TIMESTAMP_NTZ
"""
_EDITED_ATTRIBUTES_SCHEMA = """
    object_id STRING, coll_id STRING, coll_type STRING, meta_key STRING, meta_value STRING, updated_by STRING,
    stamp TIMESTAMP_NTZ
"""

SCHEMAS = {
    "loan_entries": """
        id BIGINT, lan_id STRING, sublan_id STRING, entry_date DATE, entry_timestamp TIMESTAMP_NTZ, due_date DATE,
        txn_set STRING, txn_set_id STRING, entry_set STRING, entry_set_id STRING, account STRING, head STRING,
        subgroup STRING, debit DECIMAL(12,2), credit DECIMAL(12,2), reason STRING, txn_ref STRING,
        success_ref STRING, posted_by STRING, voucher_no STRING, current_meta STRING
    """,
    "sublan": _OBJECT_ATTRIBUTES_SCHEMA,
    "sublan_collection": """
        object_id STRING, reference_id STRING, coll_type STRING, meta_key STRING, meta_value STRING,
        stamp TIMESTAMP_NTZ
    """,
    "lapp_meta": _EDITED_ATTRIBUTES_SCHEMA,
    "lead_meta": _EDITED_ATTRIBUTES_SCHEMA,
    "lookup_meta": _OBJECT_ATTRIBUTES_SCHEMA,
    "process_turnaround": """
        id BIGINT, lapp_id STRING, process_id STRING, process_type STRING, process_stage STRING,
        process_status STRING, process_dt TIMESTAMP_NTZ, updated_by STRING
    """,
    "credit_accounts": "lapp_id STRING, acct_type STRING, current_bal STRING",
    "callcenter_queue": """
        object_id STRING, object_type STRING, mobile_number STRING, agency STRING, stage STRING, status STRING,
        reason STRING, personal_email STRING, channel_code STRING, product STRING, loan_city STRING,
        object_date STRING, email_count INT, sms_count INT, calling_count INT, calling_start_date TIMESTAMP_NTZ,
        calling_end_date TIMESTAMP_NTZ
    """,
    "call_center_agencies": "object_id STRING, agency STRING",
    "data_changes": "id BIGINT, stamp STRING, object_id STRING, activity STRING, object_type STRING",
    "post_changes": """
        change_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, post_id BIGINT, post_parent BIGINT, post_type STRING,
        post_date TIMESTAMP_NTZ, post_name STRING, post_title STRING,
        postmeta ARRAY<STRUCT<meta_key: STRING, meta_value: STRING>>
    """,
    "prior_lead_archive": """
        archive_id BIGINT, lead_id STRING, lead_date DATE, stamp TIMESTAMP_NTZ, lead_meta STRING, is_lead_meta INT,
        lead_meta_deleted INT
    """,
    "prior_lapp_archive": """
        lapp_id STRING, archive_id BIGINT, lapp_date DATE, stamp TIMESTAMP_NTZ, lapp_stage STRING, lapp_meta STRING,
        is_lapp_meta INT, lapp_meta_deleted INT
    """,
}

# These published tables are partitioned by month, so single-month reads benefit from partition pruning.
PARTITION_COLUMNS = {"loan_monthly_obs": ["obs_month"], "loan_daily_obs": ["obs_month"]}
