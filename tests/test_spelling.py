from itertools import product

from barwright.operators.spelling import resolve_symbols


def resolve_typed_symbols(
    spark, input_symbols: list, listed_symbols: list[str]
) -> dict:
    input_symbols, listed_symbols = (
        spark.createDataFrame([(symbol,) for symbol in symbols], "symbol string")
        for symbols in (input_symbols, listed_symbols)
    )
    return {
        row.symbol: row[2:]
        for row in resolve_symbols({"typed": input_symbols}, listed_symbols).collect()
    }


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_resolve_symbols_handles_each_typo_type(spark):
    long_text = "ABC " * 50_000
    input_symbols = [
        "ABC",
        None,
        " abc",
        " abc",
        "AB",
        "BAC",
        "MOON",
        "MOOOON",
        "é𝔸",
        "É",
        "\tXY",
        long_text,
    ]
    assert resolve_typed_symbols(
        spark, input_symbols, ["ABC", "ABD", "MOOON", "É𝔸", "XY"]
    ) == {
        " abc": (2, 0, 1, "ABC"),
        "AB": (1, 1, 2, None),
        "BAC": (1, None, 0, None),
        "MOON": (1, 1, 1, "MOOON"),
        "MOOOON": (1, 1, 1, "MOOON"),
        "é𝔸": (1, 1, 1, "É𝔸"),
        "É": (1, 1, 1, "É𝔸"),
        "\tXY": (1, 1, 1, "XY"),
        long_text: (1, None, 0, None),
    }


def test_resolve_symbols_matches_brute_force_for_short_symbols(spark):
    symbols = [
        "".join(letters)
        for length in range(5)
        for letters in product("ABa ", repeat=length)
    ]
    listed_symbols, expected = symbols[3::17], {}
    for symbol in set(symbols) - set(listed_symbols):
        distances = {
            candidate: edit_distance(symbol.strip().upper(), candidate.strip().upper())
            for candidate in listed_symbols
        }
        min_distance = min(
            (distance for distance in distances.values() if distance < 2), default=None
        )
        matches = [
            candidate
            for candidate in listed_symbols
            if distances[candidate] == min_distance
        ]
        expected[symbol] = (
            1,
            min_distance,
            len(matches),
            matches[0] if len(matches) == 1 else None,
        )
    assert resolve_typed_symbols(spark, symbols, listed_symbols) == expected
