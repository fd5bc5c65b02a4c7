"""Lenient number parsing against a plain-Python statement of the rule, on generated cells."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockyard import schemas
from stockyard.operators import feeds

from stockyard.operators.drafts import WS_CHARS as WS  # the white-space set, stated once
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
CELL = st.text(alphabet=st.sampled_from(list("0123456789+-.eE,xa$ ") + ["\u00a0", "\u3000", "\uff11", "\t", "\ufeff"]),
               max_size=14)


def expected_int(cell):
    m = INT_RE.match(cell.strip(WS))
    if not m:
        return 0, False
    v = int(m.group(0))
    return (v, False) if -2**31 <= v < 2**31 else (0, True)


def expected_money(cell):
    m = DEC_RE.match(cell.strip(WS))
    if not m:
        return Decimal("0.00"), False
    try:
        v = Decimal(m.group(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00"), True
    return (v, False) if abs(v) < Decimal("100000000") else (Decimal("0.00"), True)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(CELL, CELL), min_size=50, max_size=200))
def test_parsing_matches_rule(spark, cells):
    rows = [(i + 2, f"S{i}", None, None, None, None, None, g, None, None, None, None, l)
            for i, (g, l) in enumerate(cells)]
    out = {r.row_no: r for r in feeds.normalize_product_feed(
        spark.createDataFrame(rows, schemas.PRODUCT_FEED)).collect()}
    for i, (g, l) in enumerate(cells):
        r = out[i + 2]
        (iv, io), (mv, mo) = expected_int(g), expected_money(l)
        assert (r.stock_adjust_count, r.price) == (iv, mv), (g, l)
        assert r.reject_reason == ("number_overflow" if io or mo else None), (g, l)
