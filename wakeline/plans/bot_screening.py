"""Bot detection pipeline, from the raw CSV export to tables of suspected bots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from wakeline.canvas.bots import DEFAULT_RULES, BotRules, screen_heavy_users, spot_ratio
from wakeline.canvas.ingest import read_export, parse_raw_placements
from wakeline.plans.stages import Stages
from wakeline.sources.filesystem import Storage


def screen_for_bots(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rules: BotRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the export, apply the cadence and same-spot rules, and return one row of user and suspect counts.

    Writes ``placements``, ``heavy_users``, ``cadence_suspects``, ``same_spot_suspects`` and ``summary`` under
    ``output_dir``. The ingestion stage is reused while the input files are unchanged, even if the rules change.
    """
    storage = Storage(spark)
    storage.refuse_overlap(input_path, output_dir)
    files = storage.data_files(input_path)
    placements = Stages(spark, output_dir, files).table(
        "placements", lambda: parse_raw_placements(read_export(spark, input_path))
    )

    stages = Stages(spark, output_dir, (files, rules))
    heavy_users = stages.table(
        "heavy_users", lambda: screen_heavy_users(placements, rules)
    )
    stages.table(
        "cadence_suspects",
        lambda: heavy_users.filter("by_cadence").select(
            "user_id", "events", "mean_gap"
        ),
    )
    stages.table(
        "same_spot_suspects",
        lambda: heavy_users.filter("by_same_spot").select(
            "user_id", "events", "unique_coords", spot_ratio().alias("ratio")
        ),
    )
    return stages.table("summary", lambda: _summarize_suspects(placements, heavy_users))


def _summarize_suspects(placements: DataFrame, heavy_users: DataFrame) -> DataFrame:
    user_count_df = placements.select("user_id").distinct().agg(count("*"))
    return heavy_users.agg(
        count("*").alias("heavy_users"),
        count_if("by_cadence").alias("cadence_suspects"),
        count_if("by_same_spot").alias("same_spot_suspects"),
        count_if(col("by_cadence") & col("by_same_spot")).alias("both_rules"),
    ).select(user_count_df.scalar().alias("users"), "*")
