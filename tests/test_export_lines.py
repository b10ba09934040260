"""Compare export cell parsing with Python's number parsing on synthetic cell values."""

import math
import random

import pytest

from batchspectra.operators import export_lines
from tests import plant
from tests.compare import collect_sorted_rows

CELL_FRAGMENTS = [
    "",
    " ",
    "+",
    "-",
    ".",
    "e",
    "E",
    "0",
    "7",
    "12",
    "308",
    "9" * 18,
    "NaN",
    "d",
    "\t",
]
POSITIONS = {"ph": 3, "batch_id": 10, "ch_2088": 350, "ch_677": 1761}
INVALID = object()


def value_of(text: str, is_integer: bool):
    text = text.strip(" ")
    if text in ("", "NaN"):
        return None
    if not set(text) <= set("0123456789+-.eE"):
        return INVALID
    try:
        value = int(text) if is_integer else float(text)
    except ValueError:
        return INVALID
    in_range = -(2**63) <= value < 2**63 if is_integer else math.isfinite(value)
    return value if in_range else INVALID


@pytest.mark.parametrize("name", POSITIONS)
def test_cell_parsing_matches_python_on_random_input(spark, name):
    rng = random.Random(name)
    texts = [
        "".join(rng.choices(CELL_FRAGMENTS, k=rng.randint(1, 5))) for _ in range(1200)
    ]
    lines = plant.make_export_file(
        "a", (plant.make_export_line(changed={POSITIONS[name]: t}) for t in texts)
    )
    values = enumerate((value_of(text, name == "batch_id") for text in texts), 1)
    expected = [(line_no, value) for line_no, value in values if value is not INVALID]

    status_df = export_lines.with_status(
        plant.make_df(spark, "export_lines", lines).repartition(3)
    )
    valid_df = export_lines.good_lines(status_df)
    assert (
        collect_sorted_rows(
            export_lines.parse_samples(valid_df, "line_no"), "line_no", name
        )
        == expected
    )
    assert (
        collect_sorted_rows(valid_df, "line_no", export_lines.parse_cell(name))
        == expected
    )
