"""Number texts parse like exact decimal arithmetic truncated toward zero."""

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.functions.numbers import text_to_long

LONG_MAX = 2**63 - 1

number_texts = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.from_regex(r"[0-9]{1,14}", fullmatch=True),
    st.one_of(st.just(""), st.from_regex(r"\.[0-9]{0,25}", fullmatch=True), st.from_regex(r"\.9{15,25}", fullmatch=True)),
    st.one_of(st.just(""), st.from_regex(r"[eE][+-]?[0-9]{1,2}", fullmatch=True)),
    st.sampled_from(["", " ", "  "]),
)


def expected(text: str):
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    whole = int(value)  # int() of a Decimal truncates toward zero
    # Values needing more than 20 integer digits do not fit the exact decimal.
    if abs(value) >= Decimal(10) ** 20 or abs(whole) > LONG_MAX:
        return "out of range"
    # Fractions beyond 18 digits are cut, never rounded up into the integer.
    return whole


@settings(max_examples=8, deadline=None)
@given(st.lists(number_texts, min_size=50, max_size=150))
def test_text_to_long_truncates_exactly(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(text_to_long("s")).collect()]
    for text, value in zip(texts, got):
        want = expected(text)
        if want == "out of range":
            continue
        assert value == want, (text, value, want)
