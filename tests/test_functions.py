"""Test the shared column expressions."""

from pyspark.sql import functions as F

from creaseline.functions import ball_sets, labels, ratios
from tests.builders import values


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_season_year_parses_end_year(spark):
    expected = {"2005": 2005, "2003/04": 2004, "2006/2007": 2007, "1999/00": 1900}
    expected |= dict.fromkeys(
        ["TBC", "", "205", "2005\n", "2003/4", "2003/004", "٢٠٠٥", "2003-04"]
    )
    assert evaluate(spark, *(labels.season_year(F.lit(s)) for s in expected)) == list(
        expected.values()
    )


def test_fallback_ids_drop_dots_and_replace_spaces(spark):
    expected = {
        "A. B Cee": "x_A_B_Cee",
        " Zoë\t": "x__Zoë\t",
        "\U0001f3cf.": "x_\U0001f3cf",
        "": "x_",
    }
    names_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("name"))
    assert (
        dict(values(names_df.selectExpr("name", labels.fallback_id("name"))))
        == expected
    )


def test_ratios_round_half_away_from_zero_as_doubles(spark):
    quotients = [
        F.try_divide(F.lit(a), F.lit(b)) for a, b in [(23, 40), (1, 8), (-1, 8), (1, 0)]
    ]
    assert evaluate(spark, *map(ratios.rounded, quotients)) == [0.57, 0.13, -0.13, None]


def test_delivery_bitmaps_are_correct_at_block_boundaries(spark):
    members = [-65, -64, -1, 0, 62, 63, 64, 127, 128]
    bitmaps = (
        spark.range(1)
        .select(F.explode(F.lit(members).cast("array<bigint>")).alias("delivery_seq"))
        .groupBy(F.expr(ball_sets.BLOCK_EXPR))
        .agg(F.expr(ball_sets.BLOCK_MASK_EXPR))
    )
    actual = bitmaps.selectExpr(
        "*", "explode(sequence(64 * block, 64 * block + 63)) AS seq"
    )
    actual = actual.selectExpr(
        "seq", ball_sets.holds("seq"), ball_sets.count_bits_from("seq")
    )
    assert values(actual) == [
        (seq, seq in members, sum(seq <= member <= seq | 63 for member in members))
        for seq in range(-128, 192)
    ]
