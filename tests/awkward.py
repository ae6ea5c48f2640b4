"""Small edge-case versions of every input table. All content, including the malformed text, is synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.jobs.inputs import CONTACT_FEATURES, CONTACT_NUMBERS

START = datetime(2025, 3, 9, 22, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FEATURE_TYPES = {
    name: pa.int32() if name in CONTACT_NUMBERS else pa.string()
    for name in CONTACT_FEATURES
}
TEXTS = ["a", "a", "b", "single", "student", "Student", "retired ", "", None]
EDGE_CASE_TEXTS = [
    'say "hi"',
    "x,y",
    "two\nlines",
    "tab\t\\",
    "café",
    "cafe\u0301",
    "\U0001f600",
    "\uff5e",
    "NA",
    "c\rr",
]

CALL_LINE = "30,a,single,b,no,no,no,mobile,may,mon,10,1,999,0,none,1.5,2,-3e1,.5,5.,yes"
VECTOR_TEXT = " ".join(["0.5"] * 99)
FILES = {
    "marketing/plain.csv": f"{CALL_LINE}\n\n{CALL_LINE}\r\n1,2\n{CALL_LINE.replace('30', '3.0').replace('1.5', 'nan')}",
    "marketing/deep/quoted.csv": '\ufeff"y";"age";"emp.var.rate";"month";other\r\nno;"7";NA;"a;""b""";x\n'
    '"";-1; 2;"NA";\n"open;1;2;3;4\nyes;99999999999;1e2;mid"quote;x\n;;;;\n',
    "marketing/tabs.csv": "job\tage\tdefault\na,b,c,d\t1\tno\n",
    "marketing/tie.csv": "age|job,x\n1|a,2\n",
    "marketing/pipes.csv": "age|job\n1|a\n 2|b|c\n",
    "marketing/late-start.csv": f"\n{CALL_LINE}\n",
    "marketing/open-header.csv": f'"age,job\n{CALL_LINE}\n',
    "marketing/header-only.csv": "age,job\n",
    "marketing/empty.csv": "",
    "marketing/_SUCCESS": "done",
    "flowers/train/a.csv": "1,2,3,4,header\n5.1,3,1.4,.2,p\n5.1,3,1.4,.2,p\r\n\nNA,?,1e1,+2,NA\n1,2\n 1,2,3,4,\n",
    "flowers/extra/sub/b.csv": 'h\n1,2,3,4,"q"\n1,2,3,4,5,6',
    "flowers/stray.csv": "h\n1,2,3,4,p\n",
    "vectors/a.txt": f"2 100\n  w {VECTOR_TEXT}  -1e-3 \r\nw {VECTOR_TEXT} 1\nbad {VECTOR_TEXT} nan\nshort 1 2\n",
    "vectors/b.txt": f"7 {VECTOR_TEXT} 1d\nx {VECTOR_TEXT} 1e999\ny {VECTOR_TEXT} +2.",
    "records/a.jsonl": '{"age":1,"job":"","extra":[1]}\n \n{"age":"1","job":2,"pdays":2.0,"campaign":3000000000}\r\n'
    '[1]\nnull\n{"age":1} x\n{"age":\n{}\n{"Age":1,"job":"\\u00e9\\n","previous":-2}\n{\'age\':1}',
    "records/b.json": '[{"age":5,"job":"a"}, 3, null, "{}", {"age":1e1}]',
    "records/cut.json": '[{"age":5},',
    "records/object.json": '{"age":5}',
    "records/none.json": "[]",
    "records/empty.json": "",
    "sparse/a.libsvm": "1 1:2 1000:-1e-2\n -0.5  3:0 4:1 \r\n1\n\n"
    "1 0:1\n1 1001:1\n1 2:1 2:1\n1 3:1 2:1\n1 2:\nx 1:1\n1 1:nan\n1 1:1:1",
}
PLANT_JSON_FIELDS = '"sepal_width":3,"petal_length":1.5,"petal_width":2e-1'
SPLINE_BODIES = {
    "application/json": [
        f'[{{{PLANT_JSON_FIELDS},"species":"p"}},{{{PLANT_JSON_FIELDS},"species":null,"extra":{{}}}}]',
        ' {"sepal_width":[1,2],"petal_length":[3,"4"],"petal_width":[null,true],"species":["p",5]}',
        '{"sepal_width":[1],"petal_length":[3],"petal_width":[2],"Species":["p"]}',
        '{"sepal_width":[1,2],"petal_length":[3]}',
        f"{{{PLANT_JSON_FIELDS}}}",
        f"[{{{PLANT_JSON_FIELDS}}},null]",
        f"[{{{PLANT_JSON_FIELDS}}}] trailing",
        f"[{{{PLANT_JSON_FIELDS}",
        *["[{}]", "[]", "{}", "7", "null", "", None],
    ],
    "text/csv": [
        "sepal_width,b,c,d\r\n3,1.5,0.2,p\r\n\r\n3,1.5,0.2,NA\r\n",
        "1,2,3,\n1,NA,x,q",
        "1,2,3,p\n1,2",
        "",
        None,
    ],
    "application/JSON": ["1,2,3,p", f"[{{{PLANT_JSON_FIELDS}}}]"],
    None: ["1,2,3,p", "\nsepal_width,b,c,d"],
}
VECTOR_BODIES = [
    '{"instances":["w1","w1","\\u0077\\u0032",3,null,["w1"],"w0","nobody"]}',
    *['{"instances":[]}', '{"instances":"w1"}', '["w1"]', '{"instances":["w1"', None],
]
HYPERPARAMETER_PAYLOADS = [
    '{"target":"t","degree":"2","thresh":"1e-3","prune":"TRUE"}',
    '{ "prune":true, "thresh":0.001, "degree":2 }',
    '{"target":7,"degree":"2.0","thresh":" 1","prune":"true","num_round":99999999999}',
    '{"eta":"NaN","alpha":-0.5,"max_depth":3.0,"max_depth":"-4","prune":"FALSE","target":""}',
    *['{"eta":0.5', "[1]", "{}", "null", None],
]
LOG_MESSAGES = [
    '[1] "mse: 0.031" gcv: 0.04',
    "rmse: 0.2 mse: 3e-04 mse: 0.5.",
    "[9]\ttrain-auc:0.81\tvalidation-auc:0.79\tvalidation-auc:0.5",
    "mse: -2 Xmse:1 mse:  7 gcv: .",
    "mse: 0.25 validation-auc:0.25",
    *["mse: NaN", "", None],
]


def write_edge_case_tables(output_dir: Path) -> Path:
    for name, builder in TABLE_BUILDERS.items():
        pq.write_table(builder(random.Random(name)), output_dir / f"{name}.parquet")
    return output_dir


def _build_table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.table(list(zip(*rows)), pa.schema(types))


def _ids(count: int) -> list[int]:
    return [-(2**62), 2**62 + 1, *range(-3, count - 5)]


def _random_features(rng: random.Random, live: bool = False) -> dict:
    features = {
        name: rng.choice([0, 1, 2, 40, 999, None] if name in CONTACT_NUMBERS else TEXTS)
        for name in CONTACT_FEATURES
    }
    features["job"] = rng.choice(TEXTS + EDGE_CASE_TEXTS)
    if live:
        return features | {
            "age": rng.choice([-5, 30, 2000, None]),
            "housing": rng.choice(["a", "new"]),
            "pdays": -rng.randrange(2),
        }
    return features | {
        "loan": None,
        "contact": "mobile",
        "previous": 7,
        "pdays": rng.choice([-1, 3, 999, None]),
    }


def _build_contacts(rng: random.Random) -> pa.Table:
    economic_columns = (
        "emp_var_rate",
        "cons_price_idx",
        "cons_conf_idx",
        "euribor3m",
        "nr_employed",
    )

    def make_contact(contact_id: int) -> dict:
        features = _random_features(rng)
        indicators = (
            rng.choice([nan, inf, -inf, None, 0.1, -0.0, 0.0, -2.5]),
            None,
            0.1,
            rng.random(),
            5.0 * (contact_id % 3),
        )
        call_outcome = {
            "duration": 1 if contact_id == 0 else None,
            "y": rng.choice(["yes", "no", "no", "YES", None]),
        }
        return {
            "contact_id": contact_id,
            **features,
            **dict(zip(economic_columns, indicators)),
            **call_outcome,
        }

    rows = list(map(make_contact, _ids(230)))
    columns = [
        "contact_id",
        *CONTACT_FEATURES[:10],
        "duration",
        *CONTACT_FEATURES[10:],
        *economic_columns,
        "y",
    ]
    types = FEATURE_TYPES | {
        "contact_id": pa.int64(),
        "duration": pa.int32(),
        "y": pa.string(),
    }
    return pa.Table.from_pylist(
        rows, pa.schema({name: types.get(name, pa.float64()) for name in columns})
    )


def _build_plants(rng: random.Random) -> pa.Table:
    def sample_measurement() -> float | None:
        return (
            rng.choice([nan, inf, None, 90.0])
            if rng.random() < 0.03
            else rng.randrange(8) / 10 + 1
        )

    rows = [
        (
            specimen_id,
            sample_measurement(),
            *(
                [1.0] * 3
                if specimen_id % 3 == 0
                else [sample_measurement() for _ in range(3)]
            ),
            rng.choice(["p", "P", "q.r", "", None]),
        )
        for specimen_id in _ids(400)
    ]
    numeric_fields = dict.fromkeys(
        ["sepal_length", "sepal_width", "petal_length", "petal_width"], pa.float64()
    )
    return _build_table(
        rows, specimen_id=pa.int64(), **numeric_fields, species=pa.string()
    )


def _build_corpus(rng: random.Random) -> pa.Table:
    words = (
        [f"w{i}" for i in range(30)]
        + ["no\u00a0break", "\U0001f600", "\uff5e", "W1", "w1."]
        + ["w1"] * 20
    )
    texts = [None, "", " \t\r\n", "once", *[" a  a\ta\r\na "] * 2]
    texts += [
        " ".join(rng.choices(words, k=length)) for length in (3, 40, 1000, 1001, 2500)
    ]
    return _build_table(
        list(zip(_ids(len(texts)), texts)), line_id=pa.int64(), text=pa.string()
    )


def _build_vectors(rng: random.Random) -> pa.Table:
    ones = [1.0] * 99
    invalid = [
        None,
        [],
        ones,
        [*ones, None],
        [*ones, nan],
        [*ones, -inf],
        [*ones, 1.0, 1.0],
    ]
    vectors = [
        [0.0] * 100,
        *([rng.gauss(0, 1) for _ in range(100)] for _ in range(12)),
        *[[*ones, -0.0]] * 14,
        *invalid,
    ]
    rows = [(100 - 3 * i, f"w{i}", vector) for i, vector in enumerate(vectors)]
    return _build_table(
        rows, word_id=pa.int64(), word=pa.string(), vector=pa.list_(pa.float32())
    )


def _build_ratings(rng: random.Random) -> pa.Table:
    words = [f"w{i}" for i in range(36)] + ["w1"] * 20 + ["W1", " w1", None]
    rows = [
        (
            rating_id,
            rng.choice(words),
            rng.choice(words),
            rng.choice([0, 2.5, 5, 5, 10, nan, inf, None]),
        )
        for rating_id in _ids(300)
    ]
    return _build_table(
        rows,
        rating_id=pa.int64(),
        word_a=pa.string(),
        word_b=pa.string(),
        rating=pa.float64(),
    )


def _request_time(request_id: int) -> datetime:
    """Return a timestamp near a week boundary, or just before the Unix epoch for request 0."""
    if request_id == 0:
        return datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    return START + timedelta(minutes=30 * (request_id % 9), days=7 * (request_id % 2))


def _build_captured_predictions(rng: random.Random) -> pa.Table:
    rows = [
        (
            request_id,
            _request_time(request_id),
            _request_time(request_id)
            + timedelta(minutes=rng.choice([-5, 0, 1, 149, 150, 179, 180, 4000])),
            "rare" if request_id == 5 else rng.choice(["web", "web", "app", "none"]),
            rng.choice(["deposit-web-a", "b", "empty", "retired", None]),
            rng.choice([1, 1, 2, 3, None]),
            rng.choice(["10.0.0.1", "10.0.0.2", "", None]),
            None if rng.random() < 0.1 else _random_features(rng, live=True),
            rng.choice(
                [
                    0.0,
                    0.25,
                    0.5,
                    0.5,
                    1.0,
                    rng.random(),
                    rng.random(),
                    -1.0,
                    1.5,
                    nan,
                    None,
                ]
            ),
        )
        for request_id in _ids(300)
    ]
    rows += [rows[7]] * 150 + rng.sample(rows, 30)
    rng.shuffle(rows)
    string_fields = dict.fromkeys(["endpoint", "variant"], pa.string())
    other_fields = {
        "caller_id": pa.int64(),
        "source_ip": pa.string(),
        "features": pa.struct(FEATURE_TYPES),
        "score": pa.float64(),
    }
    return _build_table(
        rows,
        request_id=pa.int64(),
        ts=TIMESTAMP_TYPE,
        logged_at=TIMESTAMP_TYPE,
        **string_fields,
        **other_fields,
    )


def _build_ground_truth(rng: random.Random) -> pa.Table:
    delays = [timedelta(hours=hours) for hours in (-1, 0, 1, 1, 24, 100)] + [
        timedelta(hours=24, microseconds=1)
    ]
    keys = rng.choices(_ids(320), k=600) + [2] * 300
    rows = [
        (
            key,
            _request_time(key) + rng.choice(delays),
            rng.choice([0, 0, 1, 1, -1, None]),
        )
        for key in keys
    ]
    rng.shuffle(rows)
    return _build_table(
        rows, request_id=pa.int64(), label_ts=TIMESTAMP_TYPE, label=pa.int32()
    )


def _build_variants(rng: random.Random) -> pa.Table:
    def make_terms() -> list:
        numeric = [(name, None, rng.gauss(0, 0.002)) for name in CONTACT_NUMBERS]
        categorical = [
            (name, level, rng.gauss(0, 1))
            for name in ("job", "job", "marital", "housing")
            for level in TEXTS
        ]
        return [
            *numeric,
            *categorical,
            ("age", "ignored", 0.001),
            ("unknown", "a", 5.0),
            (None, "a", 5.0),
        ]

    rows = [
        ("deposit-web-a", "web", 3, -0.5, make_terms()),
        ("b", "web", 1, 0.5, make_terms()),
        ("off", "web", 0, 0.5, make_terms()),
        ("empty", "app", 2, 0.0, []),
        ("unused", "elsewhere", 1, 0.0, make_terms()),
    ]
    term_type = pa.struct(
        {"feature": pa.string(), "category": pa.string(), "weight": pa.float64()}
    )
    string_fields = dict.fromkeys(["variant", "endpoint"], pa.string())
    return _build_table(
        rows,
        **string_fields,
        traffic_weight=pa.int32(),
        intercept=pa.float64(),
        terms=pa.list_(term_type),
    )


def _build_raw_requests(rng: random.Random) -> pa.Table:
    requests = [
        ("flower-spline", content_type, body)
        for content_type, bodies in SPLINE_BODIES.items()
        for body in bodies
    ]
    requests += [
        ("word-vectors", rng.choice(["application/json", None]), body)
        for body in VECTOR_BODIES
    ]
    rows = [
        (invocation_id, _request_time(invocation_id), *request)
        for invocation_id, request in enumerate(requests)
    ] * 2
    rng.shuffle(rows)
    return _build_table(
        rows,
        invocation_id=pa.int64(),
        ts=TIMESTAMP_TYPE,
        **dict.fromkeys(["endpoint", "content_type", "body"], pa.string()),
    )


def _build_training_jobs(rng: random.Random) -> pa.Table:
    rows = [
        (
            job_id,
            rng.choice([1, 1, 1, 2, 3, 4, None]),
            rng.choice([1, 2, 9, *[None] * 12]),
            rng.choice(["study", "", None]),
            rng.choice(["spline", "boosted-trees"]),
            rng.choice(["mse", "mse", "validation-auc", "rmse", None]),
            rng.choice(["Minimize", "Maximize", "minimize", None]),
            rng.choice([*HYPERPARAMETER_PAYLOADS, json.dumps({"eta": rng.random()})]),
            rng.choice(["Completed", "Completed", "Failed", "InProgress"]),
            START + timedelta(minutes=rng.randrange(4)),
            rng.choice([START + timedelta(seconds=90.5), None]),
        )
        for job_id in _ids(80)
    ]
    id_fields = dict.fromkeys(["job_id", "tuning_id", "parent_tuning_id"], pa.int64())
    string_columns = [
        "experiment",
        "algorithm",
        "objective_metric",
        "objective_type",
        "hyperparameters",
        "status",
    ]
    return _build_table(
        rows,
        **id_fields,
        **dict.fromkeys(string_columns, pa.string()),
        started_at=TIMESTAMP_TYPE,
        ended_at=TIMESTAMP_TYPE,
    )


def _build_training_logs(rng: random.Random) -> pa.Table:
    rows = [
        (
            job_id,
            line_no,
            START + timedelta(seconds=rng.randrange(-90, 300, 30)),
            rng.choice(LOG_MESSAGES),
        )
        for job_id in _ids(85)
        for line_no in range(-1, 200 if job_id == 1 else rng.randrange(-1, 4))
    ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return _build_table(
        rows,
        job_id=pa.int64(),
        line_no=pa.int32(),
        ts=TIMESTAMP_TYPE,
        message=pa.string(),
    )


def _build_files(_: random.Random) -> pa.Table:
    rows = [
        (file_id, path, START, text.encode())
        for file_id, (path, text) in enumerate(FILES.items())
    ]
    return _build_table(
        rows,
        file_id=pa.int64(),
        path=pa.string(),
        modified_at=TIMESTAMP_TYPE,
        content=pa.binary(),
    )


TABLE_BUILDERS = {
    "campaign_contacts": _build_contacts,
    "flower_measurements": _build_plants,
    "corpus_lines": _build_corpus,
    "word_vectors": _build_vectors,
    "rated_pairs": _build_ratings,
    "captured_predictions": _build_captured_predictions,
    "ground_truth": _build_ground_truth,
    "model_variants": _build_variants,
    "scoring_requests": _build_raw_requests,
    "training_jobs": _build_training_jobs,
    "training_logs": _build_training_logs,
    "stored_files": _build_files,
}
