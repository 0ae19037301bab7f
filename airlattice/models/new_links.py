"""Link prediction for the airport pairs a carrier will serve next, using a gravity model of past airport activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from airlattice.operators.routes import with_airport_pair
from airlattice.schemas import PAIR_KEY
from airlattice.workspace import checkpoint_frame


def predict_new_links(markets: DataFrame, year: int, top_k: int = 100) -> DataFrame:
    """Predict each carrier's `top_k` new airport pairs from data before `year`, and flag those flown in `year`.

    An airport's weight (`pull`) is the total years served across its links with the carrier. A pair's score
    is its expected link-years if they were distributed in proportion to those weights.

    The result is exact without enumerating all pairs. With airports ranked by weight, the pair of ranks i < j
    is dominated by every pair with ranks at most i and j: i*j - i*(i+1)/2 pairs, including itself.
    It is a candidate only if that count is at most `top_k` plus the number of pairs already served.
    """
    links = checkpoint_frame(
        with_airport_pair(markets.where(col("year") <= year))
        .select("opcarrier", *PAIR_KEY, "year")
        .distinct()
        .groupBy("opcarrier", *PAIR_KEY)
        .agg(
            count_if(col("year") < year).alias("years_served"),
            bool_or(col("year") == year).alias("flown"),
        )
    )
    carrier_window = Window.partitionBy("opcarrier")
    rank = col("rank")
    ranked_airports = checkpoint_frame(
        links.where(col("years_served") > 0)
        .withColumn("airport", explode(array(*PAIR_KEY)))
        .groupBy("opcarrier", "airport")
        .agg(F.sum("years_served").alias("pull"), count("*").alias("degree"))
        .withColumns(
            {
                "rank": row_number().over(
                    carrier_window.orderBy(desc("pull"), "airport")
                ),
                "airports": count("*").over(carrier_window),
                "served": F.sum("degree").over(carrier_window) / 2,
                "all_pull": F.sum("pull").over(carrier_window),
            }
        )
    )
    max_partner_rank = least(
        "airports", ceil((top_k + col("served")) / rank + (rank + 1) / 2)
    )
    partners = ranked_airports.select("opcarrier", "rank", "airport", "pull")
    endpoint_columns = ("airport", "partner")
    return (
        ranked_airports.withColumn(
            "partner_rank",
            explode(
                when(max_partner_rank > rank, sequence(rank + 1, max_partner_rank))
            ),
        )
        .join(
            partners.toDF("opcarrier", "partner_rank", "partner", "partner_pull"),
            ["opcarrier", "partner_rank"],
        )
        .select(
            "opcarrier",
            least(*endpoint_columns).alias("airport_a"),
            greatest(*endpoint_columns).alias("airport_b"),
            (col("pull") * col("partner_pull") / col("all_pull")).alias("score"),
        )
        .join(links, ["opcarrier", *PAIR_KEY], "left")
        .where(zeroifnull("years_served") == 0)
        .withColumn(
            "link_rank",
            row_number().over(carrier_window.orderBy(desc("score"), *PAIR_KEY)),
        )
        .where(col("link_rank") <= top_k)
        .select(
            "opcarrier",
            "link_rank",
            *PAIR_KEY,
            "score",
            col("flown").eqNullSafe(True).alias("flown")
        )
    )
