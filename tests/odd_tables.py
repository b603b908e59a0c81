"""Generate small edge-case input tables: nulls, ties, boundary values, duplicates and malformed text.

All data here is synthetic.
"""

import json
import random

from larder.columns import COUNT_COLUMNS, MASS_NUTRIENTS, NUTRIENTS
from larder.sources.products import NUTRIMENT_KEYS
from tests.helpers import at, found

NAN = float("nan")
CODES = [f"{n:06d}" for n in range(25)] + ["", " 000001", "000001.0", "12", "1" * 15]
NAMES = [
    None,
    "",
    "\xa0",
    "Oat &amp; rye",
    " Oat bar ",
    "oat BAR",
    "Crème of the 2_b",
    "牛乳 milk",
]
BRANDS = [
    None,
    "",
    "N/A",
    "['A &amp; B', 'C']",
    "a & b",
    " A, B",
    ", B",
    "[]",
    '["O\'x"]',
    "É\tx",
]
TAG_ARRAYS = [
    None,
    [],
    [None],
    [""],
    ["en:beverages-x"],
    ["en:a-b", None, "en:a-b"],
    ["a:b:c", "d"],
]
NUTRIENT_AMOUNTS = [
    None,
    None,
    NAN,
    -1.0,
    0.0,
    0.0,
    0.15,
    1.5,
    2.5,
    5.0,
    17.5,
    100.0,
    101.0,
    900.0,
    901.0,
]
SCORES = [None, NAN, 0.0, 0.5, 0.5, 0.75, 1.0]
RATES = [
    None,
    "None",
    "0",
    "-0.0",
    "0.2",
    " 0.20 ",
    "2e-1",
    "0.200002",
    "0.200003",
    ".1",
    "NaN",
]
PROBABILITY_VECTORS = [
    *(
        None,
        [],
        [0.5, 0.5],
        [None, 0.0, 0.0, 1.0],
        [NAN, 0.0, 0.0, 1.0],
        [1.5, -0.5, 0.0, 0.0],
    ),
    *(
        [0.3] * 4,
        [0.25] * 4,
        [0.0, 0.5, 0.5, 0.0],
        [0.0, 0.0, 0.0, 1.0],
        [0.1, 0.0, 0.9, 0.0],
    ),
    *([0.6, 0.4, 0.0, 0.0], [0.1, 0.8, 0.1, 0.0005]),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice

    def make_rows(num_rows: int, key_column: str, **column_choices) -> list[dict]:
        return [
            {key_column: n}
            | {
                name: c() if callable(c) else choice(c)
                for name, c in column_choices.items()
            }
            for n in range(num_rows)
        ][::-1]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[::5] + rows[:1] * (len(rows) // 2)

    def make_product() -> dict:
        raw_amounts = [amount for amount in NUTRIENT_AMOUNTS if amount is not NAN] + [
            " 2.5",
            "<1",
            "",
            True,
        ]
        fields = {
            "code": choice(CODES),
            "product_name": choice(NAMES),
            "brands": choice(BRANDS),
            "categories_tags": choice([*TAG_ARRAYS, "en:text"]),
            "ingredients_tags": choice(TAG_ARRAYS),
            "ingredients_text": choice(NAMES),
            **{name: choice([None, 0, "3"]) for name in COUNT_COLUMNS},
            "nutriments": choice(
                [[], {key: choice(raw_amounts) for key in NUTRIMENT_KEYS.values()}]
            ),
            choice(["note", "note", "note", "nova_group", "nutriscore_grade"]): None,
        }
        return {name: value for name, value in fields.items() if choice(range(8))}

    def make_nutriments() -> dict:
        return {
            name: choice(NUTRIENT_AMOUNTS)
            for name in ("energy_kcal_100g", *MASS_NUTRIENTS)
        }

    def maybe_corrupt(text: str) -> str | None:
        return choice([text] * 6 + [None, text[:-1], "<html>", "{}", '{"status": 0}'])

    def make_log_line() -> str | None:
        fields = {name: choice(values) for name, values in scan_choices.items()}
        line = json.dumps({"event": choice(["predict"] * 4 + ["health"]), **fields})
        return choice([maybe_corrupt(line)] * 4 + ["model loaded in 1.0s"])

    timestamps = [at(minute) for minute in (0, 0, 0.5, 15, 60, 1439.99, 1440)]
    nova_classes = [1, 2, 4]
    scan_choices = {
        "barcode": CODES[:1] * 10 + CODES,
        "latency_ms": [0.0, 1.25, 5000.0],
        "status": [200] * 5 + [404, 500, 503],
        "predicted_nova": [None, 0, 1, 2, 3, 4],
        "data_sparse": [None, True, False],
    }
    product_docs = make_rows(
        len(CODES) - 5,
        "code",
        product_name=NAMES,
        brands=BRANDS,
        categories_tags=TAG_ARRAYS,
        ingredients_tags=TAG_ARRAYS,
        ingredients_text=NAMES,
        nutriments=lambda: choice(
            [None, make_nutriments(), make_nutriments(), make_nutriments()]
        ),
        nova_group=[None, 0, *nova_classes],
        **dict.fromkeys(COUNT_COLUMNS, [None, 0, 3]),
    )
    return {
        "raw_products": make_rows(
            120,
            "row_id",
            code=[None, *CODES, *map(str, range(60))],
            product_name=NAMES,
            brands=BRANDS,
            categories_tags=[
                None,
                "",
                " ",
                ",",
                "unknown",
                "en:a-b,en:a-b",
                " en:beverages, x",
            ],
            ingredients_pseudo_text=NAMES,
            nova_group=nova_classes,
            **dict.fromkeys(COUNT_COLUMNS, [None, NAN, 1.0, 4.0]),
            **dict.fromkeys(NUTRIENTS, NUTRIENT_AMOUNTS) | {"sodium_100g": [None]},
        ),
        "product_docs": [
            row | {"code": CODES[row["code"] - 5]} for row in product_docs
        ],
        "search_pages": make_rows(
            20,
            "page_id",
            nova_class=nova_classes,
            fetched_at=timestamps,
            body=lambda: maybe_corrupt(
                json.dumps({"hits": [make_product(), None, make_product()]})
            ),
        ),
        "csv_records": make_rows(
            9, "record_id", record_text=["", "a,b", ",NA,,,,,,,1" + ",2" * 9]
        ),
        "product_responses": add_duplicates(
            make_rows(
                80,
                "response_id",
                barcode=CODES[15:],
                fetched_at=timestamps,
                http_status=[200] * 6 + [None, 404, 500],
                body=lambda: maybe_corrupt(found(make_product())),
            )
        ),
        "barcode_requests": make_rows(
            60, "request_id", list_id=[0] * 9 + [*range(20)], barcode=[None, *CODES]
        ),
        "scan_events": add_duplicates(
            make_rows(
                200,
                "event_id",
                scanned_at=timestamps,
                session_id=[None, 1, 1, 1, 2, 3],
                **scan_choices,
            )
        ),
        "log_lines": add_duplicates(
            make_rows(
                90,
                "line_id",
                logged_at=timestamps,
                instance_id=[1, 1, 2, 3],
                line_text=make_log_line,
            )
        ),
        "experiment_runs": make_rows(
            400,
            "run_id",
            experiment_id=[0] * 20 + [*range(40)],
            started_at=timestamps,
            run_role=[None, "champion", "text-ablation", *["text-dropout-sweep"] * 2],
            include_text=[None, "True", "False", "true"],
            text_dropout_frac=RATES,
            data_sha256=[None, "", "a", "b"],
            **dict.fromkeys(["f1_macro", "accuracy", "sparse_f1_macro"], SCORES),
        ),
        "model_versions": make_rows(
            60,
            "version_id",
            experiment_id=range(45),
            version_no=[1, 1, 7],
            alias_name=[None, "champion", "Champion"],
        ),
        "run_predictions": make_rows(
            150,
            "prediction_id",
            run_id=[0] * 10 + [*range(20)],
            nova_group=nova_classes,
            probabilities=PROBABILITY_VECTORS,
            stub_probabilities=PROBABILITY_VECTORS,
        ),
        "stop_words": [{"word": word} for word in ("of", "the", "it's")],
    }
