"""Generate random source tables that are schema-valid but ignore business rules. All values are synthetic test data.

The data deliberately has arbitrary label combinations, frequent ties in amounts and timestamps, orphaned foreign keys
and malformed text.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from duebook.clock import AS_OF
from duebook.operators.attributes import ITEM_FIELDS
from duebook.plans.applications.fields import (
    PERSONAL_FIELDS,
    TEXT_FIELDS,
    build_typed_fields,
)

LOAN_IDS = [*(f"L{number}" for number in range(40)), "l1", "L1 ", "", "lanx", "Ü'\\"]
APPLICATION_IDS = [
    *(f"A{number}" for number in range(150)),
    "a1",
    " ",
    *(f"both{number}" for number in range(20)),
]
LEAD_IDS = [*(f"D{number}" for number in range(80)), *APPLICATION_IDS[-20:]]
PROCESS_IDS = ["P1", "P2", "P" * 60]

NUMBERS = [
    "12",
    "0",
    "-3",
    "+7",
    " 36 months",
    "1,500",
    "NA",
    "2.5",
    "-2.505",
    ".5",
    "7.",
    "1e3",
    "239.9",
    "240",
]
NUMBERS += [
    "750",
    "998",
    "999",
    "000012",
    "1234567",
    "95000",
    "9" * 12,
    "9" * 45,
    "-0.4",
    "\t5",
    "٣",
]
DATES = [
    "20211215",
    "2021-12-01",
    "2021-11-30 23:59:59",
    "2021-12-31 17:29:00",
    "2021-12-31 17:29:01",
    "2020-01-31",
]
DATES += [
    "2020-07-01 10:00:00",
    "2021-03-14 02:30:00",
    "20001231",
    "1922-01-01",
    "1921-12-31",
    "2020-02-29",
]
BAD_DATES = [
    "2021-02-30",
    "2021-1-5",
    "20211215 ",
    "2021-12-15\n",
    "0000-00-00",
    "2021-12-15T10:00:00",
    "soon",
]
PHONES = [
    *(f"900000000{digit}" for digit in range(10)),
    *(f"70000000{number}" for number in range(10, 50)),
]
PHONES += [
    "+919000000001",
    "09000000002",
    "919000000003",
    "9000000004\n",
    "5000000000",
    "9000000005 ",
]
TEXTS = [
    "plain",
    "Plain ",
    " padded",
    "ÉÇ😀" * 100,
    'quote " and \\ and\nline',
    "=",
    "${x}",
]

# Combinations of txn_set, entry_set, head and account that match at least one business rule.
POSTINGS = """
    Monthly Instalment/Instalment/Loan Account/Loan Account Monthly Instalment
    Monthly Instalment/Instalment/Loan Account/Loan Account Principal
    Monthly Instalment/Advance EMI/Interest Income/Monthly Interest(EMI)
    NACH Update/Receipt/Loan Account/Loan Account Instalment Dues
    NACH Update/Receipt/Bank/Penalty Waiver
    NACH Update/Bounce/NACH/Loan Account Returns
    NACH Update/Drawdown NACH Not Presented/Not Presented/Loan Account Excess
    Fees/Late Payment Fees/Loan Account/Loan Account Late Payment Fees
    Fees/GST Processing Fees/Insurance Dealer/Loan Account Processing Fees
    Fees/Foreclosure Fees/Loan Account/Loan Account Foreclosure Fees
    Fees/Excess Receipt/Fee Income/Insurance Fees
    Fees/Other/Fee Income/Processing Fees
    Fees/Other/Interest Income/Broken Period Interest
    Fees/Other/Interest Income/Days Interest
    Fees/Other/Loan Status/Penalty Interest
    EOM Moratorium/Other/Loan Account/Loan Account Dues
    Other/Close/Loan Account/Loan Account Principal
    Other/Close/Bank/Principal Transfer
    Other/Other/Loan Account/Loan Account Prepayment
    Other/Other/Loan Account/Loan Account Pending Disbursement
    Other/Other/Sanction/Loan Sanction
    Other/Other/Sanction/Loan Disbursed
    Other/Other/Meta/Current Meta
    Drawdown/Other/Drawdown/Open Drawdown
    Drawdown/Other/Drawdown/Close Drawdown
    Drawdown/Other/Drawdown Instalment/Open Drawdown Instalment
    Drawdown/Other/Drawdown Instalment/Close Drawdown Instalment
    Drawdown/Other/Drawdown NACH/Register Drawdown NACH
    Drawdown/Other/Drawdown Onhold/Open Drawdown Onhold
    Drawdown/Drawdown Accrual/Drawdown Accrual/Open Drawdown Accrual
    Drawdown/Beneficiary Disbursal/Loan Account/Loan Account Principal
    Drawdown/Beneficiary Disbursal/Dealer/Some Shop
"""

STAGES = (
    ["incomplete-application"] * 6
    + ["channel-app"] * 3
    + ["rejected", "rejected", "junk", "junk", "cpv"]
)
STATUSES = [
    "your-needs",
    "your-needs",
    "no-offers",
    "appraisal-topup",
    "availed-offer",
    "active",
    "form-completed",
]


class _RandomValueGenerator(Random):
    def label(self, text: str) -> str:
        return self.choice(
            [text] * 16 + [text.upper(), text.lower(), text + "  ", " " + text]
        )

    def value(self, choices: list):
        return (
            self.choice(choices)
            if self.random() < 0.92
            else self.choice([None, "", "  "])
        )

    def maybe(self, value):
        return value if self.random() < 0.85 else None

    def time(self, start: str, days: int) -> datetime:
        seconds = self.choice([0, 0, 9000, 37859, 37860, 86399.999999])
        return datetime.fromisoformat(start) + timedelta(self.randrange(days), seconds)


def _generate_json_documents(rng: _RandomValueGenerator, build_document) -> list[str]:
    field_values = [
        *NUMBERS,
        *DATES,
        12,
        17.255,
        True,
        None,
        [1],
        {"base": 2},
        "[not an array]",
    ]
    valid_docs = [
        json.dumps(build_document(lambda: rng.choice(field_values))) for _ in range(20)
    ]
    return [
        *valid_docs,
        valid_docs[0][:-5],
        valid_docs[1] + " x",
        f"{valid_docs[2]},{valid_docs[3]}",
        f"[{valid_docs[4]}]",
        "{}",
        "null",
        "7",
    ]


def _generate_ledger_entries(rng: _RandomValueGenerator) -> list[dict]:
    postings = [line.strip().split("/") for line in POSTINGS.strip().splitlines()]
    fields = [
        "tenure",
        "interest_rate",
        "end_date",
        "next_instalment_date",
        "next_instalment_amount",
        "instalments_left",
    ]
    schedules = _generate_json_documents(
        rng, lambda random_value: {field: random_value() for field in fields}
    )
    entries = []
    for loan_id in [*LOAN_IDS, "LAN", "Lan "]:
        entry_dates = [
            rng.time("2021-06-25", 230).date() for _ in range(rng.choice([1, 4, 12]))
        ]
        entry_dates += [
            base_date.replace(day=rng.randint(1, 3)) for base_date in entry_dates[:4]
        ] + [entry_dates[0] + timedelta(1)]
        loan_postings = rng.choices(
            postings + postings[:4] * 3, k=rng.choice([2, 40, 300])
        )
        loan_postings += [["", "", "Loan Status", "Closed"]] * rng.choice([0, 0, 1, 2])
        for posting in loan_postings:
            labels = [
                label if rng.random() < 0.93 else rng.choice(postings)[index]
                for index, label in enumerate(posting)
            ]
            amount = Decimal(rng.choice(["0", "0.10", "50", "100", "100", "250.55"]))
            entry_date = rng.choice(entry_dates)
            # Instalments are mostly billed rather than reversed, so that many loans become overdue.
            is_debit = rng.random() < (
                0.5
                if posting[0] != "Monthly Instalment"
                else 0.85 if "Instalment" in posting[3] else 0.15
            )
            debit, credit = (amount, Decimal(0)) if is_debit else (Decimal(0), amount)
            row = dict(
                zip(
                    ("txn_set", "entry_set", "head", "account"),
                    map(rng.label, labels),
                    strict=True,
                )
            ) | {
                "sublan_id": loan_id,
                "lan_id": rng.choice(["K1", "K2"]),
                "entry_date": entry_date,
                "entry_timestamp": rng.time(
                    f"{entry_date - timedelta(2)}", rng.choice([3, 70])
                ),
                "due_date": rng.maybe(rng.time("2021-01-01", 500).date()),
                "txn_set_id": f"T{rng.randrange(30)}",
                "entry_set_id": f"E{rng.randrange(12)}",
                "subgroup": rng.choice(
                    [None] * 12
                    + [
                        "d1",
                        "d10",
                        "d2",
                        "D2",
                        "é",
                        "",
                        "Moratorium ",
                        "eom_moratorium",
                    ]
                ),
                "debit": debit,
                "credit": credit,
                "reason": rng.maybe(rng.label("Closed an instalment")),
                "success_ref": rng.value(TEXTS),
                "current_meta": rng.value(schedules),
            }
            entries += [row] * rng.choice([1] * 9 + [2])
    return _assign_ids(rng, entries, "id")


def _assign_ids(
    rng: _RandomValueGenerator, records: list[dict], id_column: str
) -> list[dict]:
    ids = rng.sample(range(-50, 3 * len(records)), len(records))
    return [
        record | {id_column: record_id}
        for record, record_id in zip(records, ids, strict=True)
    ]


def _generate_attributes(
    rng: _RandomValueGenerator,
    object_ids: list[str],
    coll_id: str,
    coll_type: str,
    choices_by_key: dict,
    fill_rate=0.9,
) -> list[dict]:
    return [
        {
            "object_id": object_id,
            "coll_id": rng.label(coll_id) if rng.random() < 0.97 else "other",
            "coll_type": rng.label(coll_type) if rng.random() < 0.97 else "other",
            "meta_key": rng.label(key),
            "meta_value": rng.value(choices),
            "stamp": rng.time(rng.choice(["1969-12-31", "2021-03-14"]), 2),
        }
        for object_id in object_ids
        for key, choices in choices_by_key.items()
        if rng.random() < fill_rate
        for _ in range(rng.choice([1, 1, 3]))
    ]


def _generate_loan_terms(rng: _RandomValueGenerator) -> list[dict]:
    products = _generate_json_documents(
        rng,
        lambda random_value: {
            "base": {"label": random_value(), "end_use": random_value()},
            "dealer": random_value(),
        },
    )
    term_attrs = dict.fromkeys(
        ("interest_rate", "sanction_amount", "advance_instalments"), NUMBERS
    )
    term_attrs["setup_date"] = DATES
    common_attrs = {
        "lapp_id": APPLICATION_IDS,
        "lan_id": ["K1", "K2", "K3"],
        "nbfc": TEXTS,
        "virtual_account": TEXTS,
    }
    detail_attrs = term_attrs | {
        "loan_tenure": NUMBERS,
        "product_json": products,
        "loan_end_date": DATES,
    }
    scheme_attrs = (
        common_attrs
        | term_attrs
        | {
            "tenure": NUMBERS,
            "scheme_id": ["S1", "S2", "s1"],
            "dealer_discount": NUMBERS,
        }
    )
    foreign_keys = dict.fromkeys(
        ("nach_id", "agreement_id", "ops_process_id"), PROCESS_IDS
    )
    end_dates = [
        "5 March,2021",
        "05 MAY, 2021",
        "31 june,2021",
        "5 March 2021",
        "2021-03-05",
    ]
    return [
        *_generate_attributes(
            rng,
            LOAN_IDS[5:25],
            "sublan",
            "core",
            common_attrs | {"product_id": ["S1", "X"]},
        ),
        *_generate_attributes(
            rng, LOAN_IDS[5:25], "sublan", "loan_details", detail_attrs
        ),
        *_generate_attributes(rng, LOAN_IDS[20:], "sublan", "sublan", scheme_attrs),
        *_generate_attributes(
            rng, LOAN_IDS[5:], "sublan", "dealer", {"dealer_code": TEXTS}
        ),
        *_generate_attributes(
            rng,
            LOAN_IDS[5:],
            "sublan",
            "ops",
            foreign_keys | {"ops_process": ["Active"], "nach_max_amount": NUMBERS},
            0.7,
        ),
        *_generate_attributes(
            rng,
            LOAN_IDS[2:],
            "txn",
            "txn",
            {"emi_end_date": end_dates, "nach_id": PROCESS_IDS},
            0.7,
        ),
        *_generate_attributes(rng, ["K1", "K2"], "lan", "core", {"customer_id": TEXTS}),
    ]


def _generate_loan_process_attributes(rng: _RandomValueGenerator) -> list[dict]:
    attrs_by_process = {
        "nach": dict.fromkeys(("nach_status", "nach_umrn"), TEXTS),
        "agreement": {"agreement_process": TEXTS},
    }
    for verification in ("bv", "cpv_office", "cpv_resi"):
        attrs_by_process[verification] = {
            f"{verification}_created_date": DATES,
            f"{verification}_closed_date": DATES + BAD_DATES,
            f"{verification}_vendor": TEXTS,
        }
    return [
        row | {"reference_id": loan_id}
        for loan_id in [*LOAN_IDS, None]
        for process_type, attrs in attrs_by_process.items()
        for row in _generate_attributes(
            rng, [*PROCESS_IDS, ""], "", process_type, attrs, 0.5
        )
    ]


def _generate_contacts(
    rng: _RandomValueGenerator,
    object_ids: list[str],
    object_type: str,
    extra_attrs: dict,
) -> list[dict]:
    common_attrs = {
        f"{object_type}_id": TEXTS,
        f"{object_type}_date": DATES + BAD_DATES,
        "cc_queue": ["initiated"] * 6 + ["Initiated ", "open", "CLOSED"],
        "mobile_number": PHONES,
        "turnaround_end": DATES[:5] + DATES[:2],
        "loan_city": ["north", "North ", "south"],
        "utm_source": TEXTS,
    }
    emails = [f" Person{number}@example.test " for number in range(40)]
    sparse_attrs = {
        "is_archived": ["YES", "no"],
        "personal_email": emails,
        "pan_card": [email.lower() for email in emails],
    }
    return [
        *_generate_attributes(
            rng, object_ids, object_type, "form", common_attrs | extra_attrs, 0.97
        ),
        *_generate_attributes(rng, object_ids, object_type, "form", sparse_attrs, 0.2),
    ]


def _generate_applications(rng: _RandomValueGenerator) -> list[dict]:
    application_attrs = {
        "lapp_stage": STAGES,
        "lapp_status": STATUSES,
        "lapp_datetime": [
            *DATES,
            "31-08-2021 23:59:59",
            "01-09-2021 00:00:00",
            "31-02-2021 10:00:00",
            "31-08-2021",
        ],
        "lan_id": ["K1", "K2", "K" * 60],
        "req_scheme_id": ["S1", "S2", "S3", "s1"],
        "lapp_status_label": TEXTS,
        "lead_id": LEAD_IDS[:30],
    }
    contacts = _generate_contacts(rng, APPLICATION_IDS, "lapp", application_attrs)
    existing_keys = {row["meta_key"] for row in contacts}
    keys = [
        field.key or name
        for name, field in (
            TEXT_FIELDS | build_typed_fields(AS_OF) | PERSONAL_FIELDS
        ).items()
    ]
    keys += ["decision_end_use", "loan_city_label", "debt_hypothecation"]
    mixed_values = NUMBERS + DATES + BAD_DATES + TEXTS + ["yes", "Yes ", "full"] * 3
    return [
        *contacts,
        *_generate_attributes(
            rng,
            APPLICATION_IDS,
            "lapp",
            "form",
            {key: mixed_values for key in keys if key not in existing_keys},
            0.5,
        ),
        *_generate_attributes(
            rng, ["only a co-applicant"], "co_applicant", "form", application_attrs
        ),
    ]


def _generate_lookups(rng: _RandomValueGenerator) -> list[dict]:
    scheme_attrs = dict.fromkeys(
        ("scheme_label", "bureau_account_type", "product_category"), TEXTS
    )
    table_names = [f"table{number}" for number in range(20)]
    return [
        *_generate_attributes(
            rng,
            ["S1", "S2", "S3"],
            "scheme",
            "scheme",
            scheme_attrs | {"squad": ["red", "Digital "]},
        ),
        *_generate_attributes(
            rng, ["S1", "S2"], "instalment_method", "scheme", {"default": TEXTS}
        ),
        *_generate_attributes(
            rng,
            ["north", "NORTH", "south"],
            "loan_city",
            "term",
            {"squad": ["blue", "green"]},
        ),
        *_generate_attributes(
            rng,
            [*table_names, "S1"],
            "x",
            "marketing_table",
            {"expiry_date": [*DATES, "20220101"], "note": TEXTS},
        ),
    ]


def _generate_events(rng: _RandomValueGenerator) -> list[dict]:
    process_types = ["lapp_status_change"] * 5 + [
        "lapp_stage_work_started",
        "cibil",
        "crif",
        "EXTCibil",
    ]
    stages = [
        "credit-appraisal",
        "credit-decision",
        "cpv",
        "credit-approval",
        "rejected",
        "incomplete-application",
    ]
    events = [
        {
            "lapp_id": rng.value([*APPLICATION_IDS[5:], "unknown"]),
            "process_id": rng.value(PROCESS_IDS),
            "process_type": rng.maybe(rng.label(rng.choice(process_types))),
            "process_stage": rng.maybe(rng.label(rng.choice(stages))),
            "process_status": rng.value(STATUSES),
            "process_dt": rng.maybe(
                rng.time(*rng.choice([("2021-03-13", 3), ("2021-07-01", 64)]))
            ),
            "updated_by": rng.value(TEXTS),
        }
        for _ in range(3000)
    ]
    return _assign_ids(rng, events, "id")


def _generate_post_changes(rng: _RandomValueGenerator) -> list[dict]:
    def generate_meta_item() -> dict | None:
        return rng.maybe(
            {
                "meta_key": rng.maybe(rng.label("_edit_last")),
                "meta_value": rng.value(NUMBERS),
            }
        )

    changes = [
        {
            "op": rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            "changed_at": rng.time("2021-03-14", 2),
            "post_id": rng.randrange(400),
            "post_parent": rng.maybe(rng.randrange(20)),
            "post_type": rng.label(rng.choice(["revision"] * 9 + ["page"])),
            "post_date": rng.time("2021-11-25", rng.choice([6, 6, 7])),
            "post_name": rng.value(TEXTS),
            "post_title": rng.value(TEXTS),
            "postmeta": rng.maybe(
                [generate_meta_item() for _ in range(rng.randrange(3))]
            ),
        }
        for _ in range(700)
    ]
    changes_with_ids = _assign_ids(rng, changes, "change_id")
    return changes_with_ids + rng.sample(changes_with_ids, 80)


def _generate_prior_archive(
    rng: _RandomValueGenerator, attribute_rows: list[dict]
) -> list[dict]:
    def generate_payload(lapp_id: str) -> str | None:
        items = [
            {name: row[name] for name in ITEM_FIELDS}
            for row in attribute_rows
            if row["object_id"] == lapp_id
        ]
        uppercase_keys_json = json.dumps(
            [item | {"meta_key": item["meta_key"].upper()} for item in items]
        )
        full_json = json.dumps(items)
        stale_json = json.dumps(items[:-9])
        return rng.choice(
            [
                full_json,
                full_json,
                uppercase_keys_json,
                stale_json,
                full_json[:-3],
                "[]",
                "{}",
                "[1]",
                "[{},]",
                None,
                None,
            ]
        )

    lapp_ids = [
        *rng.sample(APPLICATION_IDS, 150),
        *(f"gone{number}" for number in range(20)),
    ]
    return [
        {
            "lapp_id": lapp_id,
            "lapp_stage": rng.value(["junk", "JUNK ", "rejected"]),
            "lapp_meta": generate_payload(lapp_id),
        }
        for lapp_id in lapp_ids
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return random rows for every source table, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    contacts = [("lapp", object_id) for object_id in APPLICATION_IDS] + [
        ("lead", object_id) for object_id in LEAD_IDS
    ]
    account_types = [
        "Housing Loan",
        "Microfinance – Housing Loan",
        "Microfinance - Housing Loan",
        "CREDIT CARD ",
        "Gold Loan",
    ]
    changed_objects = (
        [("sublan", object_id) for object_id in [*LOAN_IDS, "lan ", "unknown"]]
        + contacts
        + [("lapp", "unknown"), ("LAPP", "A1")]
    )
    tables = {
        "loan_entries": _generate_ledger_entries(rng),
        "sublan": _generate_loan_terms(rng),
        "sublan_collection": _generate_loan_process_attributes(rng),
        "lapp_meta": _generate_applications(rng),
        "lead_meta": _generate_contacts(
            rng,
            LEAD_IDS,
            "lead",
            {"lead_stage": ["lead", "Lead", "lost"], "lapp_stage": STAGES},
        ),
        "lookup_meta": _generate_lookups(rng),
        "process_turnaround": _generate_events(rng),
        "credit_accounts": [
            {
                "lapp_id": rng.value(APPLICATION_IDS),
                "acct_type": rng.value(account_types),
                "current_bal": rng.value(NUMBERS),
            }
            for _ in range(600)
        ],
        "callcenter_queue": [
            {
                "object_type": object_type,
                "object_id": object_id,
                "mobile_number": rng.value(PHONES[:20]),
                "stage": rng.value(["open", "Open ", "closed", "on-hold"]),
                "calling_count": rng.maybe(2),
            }
            for object_type, object_id in rng.sample(contacts, 60)
        ],
        "call_center_agencies": [
            {"object_id": object_id, "agency": rng.value(TEXTS)}
            for object_id in dict.fromkeys(APPLICATION_IDS + LEAD_IDS)
            if rng.maybe(True)
        ],
        "data_changes": _assign_ids(
            rng,
            [
                {"object_type": object_type, "object_id": object_id}
                for object_type, object_id in rng.choices(changed_objects, k=500)
            ],
            "id",
        ),
        "post_changes": _generate_post_changes(rng),
    }
    return tables | {
        "prior_lapp_archive": _generate_prior_archive(rng, tables["lapp_meta"])
    }
