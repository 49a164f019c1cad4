"""Edge-case rows for every table. All are synthetic test data, and some are intentionally malformed."""

from datetime import datetime
from math import inf, nan

from cohortscope.catalog import LAB_ANALYTES, SCREENING_NUMERIC

BASE_TIMESTAMP = datetime(2024, 6, 1, 23, 59, 59, 999999)
LATER_TIMESTAMP = datetime(2025, 2, 1)
HEADER = ",".join([*SCREENING_NUMERIC, "diagnosed"])
RECORD = "61,1,101.5,11.2,150,6.5,1,1,0,0,1"

TEXTS = [
    "",
    "NA",
    "NA ",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "\n",
    "carriage\rreturn",
    "both\r\nends\r",
    "#comment",
    "\ufeffmark",
    "tab\t",
    "e\u0301",
    "\u00e9",
    "\U0001f9ea",
    "\uffff",
    "long " * 6000,
]

PATHS = ["../up.csv", "/root.csv", "_x/.csv", "a:b/[1]*%41.csv", "x.csv/", "y.csv\n"]

BODIES = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    HEADER,
    f"\ufeff\r\n{HEADER}\r\n\r\n{RECORD}\r\n{RECORD}",
    f"{HEADER}\n{RECORD},extra\n61,1\n \n,,,,,,,,,,\n{RECORD[:-1]}2\n{RECORD[:-1]} 1.0e0 \n",
    'diagnosed,age,age,"no,te"\n1,30,99,"two\nlines, ""quoted"""\n"0","4e1",x,\n""\n0,1d,,\n1,Infinity,,\n1,1e999,,\n',
    "flag,height,diagnosed,diagnosed\nTRUE,5'10\",0,1\nfalse,6'1\",1,x\n,NULL,None,\n",
    "Diagnosed, diagnosed,age\n1,1,1\n",
    "age,diagnosed\n" + "".join(f"{i % 90},{i % 3}\n" for i in range(3000)),
    'note,diagnosed\n"' + 'x""y,\n' * 20_000 + '",1\n',
    'age,diagnosed\n"5"0,1\n40,"never closed\n1,1\n',
]


def _with_ids(name: str, rows: list[dict], **shared) -> list[dict]:
    return [{name: 10**12 + i, **shared, **row} for i, row in enumerate(rows)]


def _make_prediction_rows(run_id: int, rows) -> list[dict]:
    shared = {"run_id": run_id, "model": "svm", "scored_at": BASE_TIMESTAMP}
    return _with_ids(
        "subject_id",
        [dict(zip(("y_true", "y_prob", "y_pred", "margin"), row)) for row in rows],
        **shared,
    )


EDGE_CASE_ROWS = {
    "blood_panels": _with_ids(
        "panel_id",
        [
            {},
            {"diagnosed": -1, "site_id": 900, **dict.fromkeys(LAB_ANALYTES, nan)},
            {
                "diagnosed": 1,
                "site_id": 901,
                "haemoglobin": inf,
                "mcv": -inf,
                "folate": -0.0,
                "drawn_at": BASE_TIMESTAMP,
            },
            *(
                {
                    "diagnosed": int(i < 2),
                    "site_id": 902,
                    "creatinine": 0.1,
                    "drawn_at": BASE_TIMESTAMP,
                }
                for i in range(7)
            ),
            *[{"site_id": 903, "mcv": 90.0}] * 150,
        ],
        received_at=LATER_TIMESTAMP,
    ),
    "screenings": _with_ids(
        "screening_id",
        [
            {},
            {
                "diagnosed": 7,
                "mcv": inf,
                "b12_level": -inf,
                "hemoglobin": nan,
                "folate_level": 0.1 + 0.2,
            },
            {
                "diagnosed": 1,
                "mcv": 100.0,
                "b12_level": 200.0,
                "intrinsic_factor_ab": 2,
                "family_history": " 1.0",
            },
            {"diagnosed": 0, "family_history": "true", "hemoglobin": 5e-324},
            *(
                {"site_id": 900, "diagnosed": i % 2, "age": 50, "note": text}
                for i, text in enumerate(TEXTS)
            ),
        ],
        received_at=LATER_TIMESTAMP,
    ),
    "uploads": _with_ids(
        "upload_id",
        [
            *(
                {"file_path": f"odd/file {i}.cSv", "body": body}
                for i, body in enumerate(BODIES)
            ),
            *({"file_path": path} for path in PATHS),
            {
                "file_path": "again.csv",
                "uploaded_at": LATER_TIMESTAMP,
                "body": f"{HEADER}\n{RECORD}\n{RECORD}",
            },
            {"file_path": "again.csv", "uploaded_at": LATER_TIMESTAMP},
            {"file_path": "again.csv", "body": f"{HEADER}\n1\n2\n3"},
            {"file_path": "emptied.csv"},
            {"file_path": "emptied.csv", "body": None},
        ],
        uploaded_at=BASE_TIMESTAMP,
        body=f"{HEADER}\n{RECORD}\n",
    ),
    "predictions": [
        *_make_prediction_rows(
            900,
            [
                (edge % 2, score, 0, None)
                for edge in range(21)
                for score in (edge * 0.05, edge / 20)
            ],
        ),
        *_make_prediction_rows(
            901,
            [
                (1, -0.0, 0, 1.0),
                (0, 0.0, 0, 1.0),
                (1, nan, 1, nan),
                (0, inf, 2, inf),
                (None, 0.5, 1, 0.0),
            ],
        ),
        *_make_prediction_rows(902, [(0, 0.2, 0, -1.0)] * 3),
        *_make_prediction_rows(
            903, [(1, 0.9, 1, 2.0), (1, 0.8, None, 1.0), (0, 0.1, 0, -1.0)]
        ),
        *_make_prediction_rows(
            904,
            [(int(i % 3 == 0), 0.5 + i * 1e-13, 1, 1000 + i % 7) for i in range(300)],
        ),
    ],
    "grid_results": [
        {
            "run_id": 900,
            "model": model,
            "config_no": config_no,
            "params": "{}",
            "finished_at": finished_at,
            **row,
        }
        for config_no, (model, row) in enumerate(
            [
                (
                    "svm",
                    {
                        "param_c": "1",
                        "test_scores": [-0.3, -0.1, -0.2],
                        "fit_times": [inf],
                    },
                ),
                (
                    "svm",
                    {
                        "param_c": "1.0",
                        "test_scores": [-0.1, -0.2, -0.3],
                        "train_scores": [],
                    },
                ),
                (
                    "svm",
                    {
                        "param_c": "1e-1",
                        "param_gamma": "scale",
                        "test_scores": [-0.01, None],
                    },
                ),
                (
                    "logistic",
                    {"param_c": "10", "param_gamma": "0.1", "test_scores": [-0.5] * 7},
                ),
                ("rf", {"test_scores": [-inf]}),
                ("rf", {"test_scores": None}),
            ]
        )
        for finished_at in (BASE_TIMESTAMP, BASE_TIMESTAMP)
    ],
    "comparisons": [
        {
            "study_id": 900,
            "line_no": line_no,
            "written_at": BASE_TIMESTAMP,
            "model": model,
            "log_loss": loss,
            "auc_roc": auc,
        }
        for line_no, (model, loss, auc) in [
            (1, ("xgb", "1d", "Infinity")),
            (2, (" XGB", ".5", "1e999")),
            (3, ("Logistic", "+5.E-1", "0x1p-1")),
            (4, (None, " 0.50 ", "-3")),
            (4, (None, " 0.50 ", "-3")),
        ]
    ],
    "linear_models": [],
    "tree_models": [],
    "kernel_models": [],
}
