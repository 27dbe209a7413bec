"""Report jobs over the listing tables of a data folder.

Each function takes the session and the data folder and returns a lazy
DataFrame. Jobs that store a result (`write_summary`, `summary_catalog_table`,
`parquet_roundtrip`) write under the given folder or the session's shared
checkpoint folder, replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlytics.functions.columns import micros_between
from carlytics.operators import cities, dealer_periods, dimensions, estimator, events, latest, make_words, price_cube, price_index
from carlytics.operators import prices, sampling, segments, spelling, statistics, stock, summary, survival, vehicles
from carlytics.operators.latest import current_listings
from carlytics.plans.cleaning_jobs import clean_listings, raw_listings
from carlytics.sources.parquet_files import write_parquet
from carlytics.sources.tables import read_table
from carlytics.storage import work_path


def make_model_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per make and model: rows, lowest/highest/mean price, distinct years.

    Rows come in make, then model order. With `output` the summary is also
    stored there as Parquet, replacing earlier output.
    """
    result = summary.ordered_summary(summary.make_model_summary(clean_listings(spark, data_dir)))
    if output:
        write_summary(result, output)
    return result


def write_summary(summary_df: DataFrame, path: str) -> None:
    """Store the summary as unpartitioned Parquet in make and model order, replacing `path`."""
    write_parquet(summary.ordered_summary(summary_df), path)


def model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per make and model, rows without a price included."""
    return summary.group_count(clean_listings(spark, data_dir))


def model_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest clean price per make and model; NULL when a group has none."""
    return summary.group_price_range(clean_listings(spark, data_dir))


def model_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean clean price per make and model, rounded half-up to cents."""
    return summary.group_mean_price(clean_listings(spark, data_dir))


def model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct model years per make and model, ascending; empty when none."""
    return summary.group_years(clean_listings(spark, data_dir))


def summary_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the make/model summary in make and model order."""
    return summary.summary_head(summary.make_model_summary(clean_listings(spark, data_dir)))


def segment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total and mean days on market per city, year and price band."""
    return segments.segment_days(clean_listings(spark, data_dir))


def segment_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every description word per city, year and price band."""
    return segments.segment_term_counts(clean_listings(spark, data_dir))


def segment_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent description words per city, year and band, ranked."""
    return segments.segment_top_words(clean_listings(spark, data_dir))


def city_year_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, year and price band: count, mean days on market, top words."""
    return segments.city_year_band_report(clean_listings(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the city/year/band report, ordered by its keys with NULLs first."""
    return segments.report_preview(city_year_band_report(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% Bernoulli sample of the clean listings with seed 42."""
    return sampling.sample_rows(clean_listings(spark, data_dir), 0.1, 42)


def keyed_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10% sample of the clean listings chosen by an MD5 hash of seed and listing id."""
    return sampling.keyed_sample_rows(clean_listings(spark, data_dir), 0.1, 42)


def sampled_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The make/model summary on 10%, 30% and 50% Bernoulli samples, tagged by fraction."""
    return sampling.sampled_summaries(clean_listings(spark, data_dir))


def keyed_sampled_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The make/model summary on nested hash-chosen 10%, 30% and 50% samples, tagged by fraction."""
    return sampling.sampled_summaries(clean_listings(spark, data_dir), keyed=True)


def summary_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clean listings as `cars` and run the summary SQL against it."""
    summary.register_view(clean_listings(spark, data_dir), "cars")
    return summary.summary_sql(spark, "cars")


def summary_catalog_table(spark: SparkSession, data_dir: str, table: str = "cars") -> DataFrame:
    """Store the clean listings as catalog table `cars`, then run the summary SQL on it.

    The table's files are placed under the shared checkpoint folder, so the
    statement reads a stored table rather than the cleaning plan. The table is
    named with its catalog and database, so a temporary view of the same name
    cannot shadow it.
    """
    name = f"spark_catalog.{spark.catalog.currentDatabase()}.{table}"
    summary.save_as_table(clean_listings(spark, data_dir), name, work_path(spark, f"table-{table}"))
    return summary.summary_sql(spark, name)


def parquet_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the summary as Parquet (replacing earlier output) and read it back."""
    path = path or work_path(spark, "make-model-summary")
    make_model_summary(spark, data_dir, output=path)
    return spark.read.parquet(path)


def approx_model_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per make and model."""
    return statistics.approx_model_price_quantiles(clean_listings(spark, data_dir))


def approx_distinct_models_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and an estimate of distinct (make, model) pairs per city."""
    return statistics.approx_distinct_models_by_city(clean_listings(spark, data_dir))


def model_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of price against model year per make and model."""
    return statistics.model_price_trend(clean_listings(spark, data_dir))


def listing_price_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on the clean listings and score every one of them."""
    return estimator.listing_price_estimator(clean_listings(spark, data_dir))


def vin_relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles offered under more than one listing id, by shared VIN."""
    return vehicles.vin_relisting_groups(raw_listings(spark, data_dir))


def listing_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest raw scrape of each listing, all columns unchanged."""
    return latest.listing_dedup_latest(raw_listings(spark, data_dir))


def current_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per listing: its latest clean scrape."""
    return current_listings(clean_listings(spark, data_dir, keep=("scraped_at", "ingested_at")))


def make_model_summary_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The make/model summary counting each listing once, by its latest clean scrape."""
    return summary.make_model_summary(current_clean_listings(spark, data_dir))


def dealer_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known dealer: clean listing count and price figures, with name and place."""
    clean = clean_listings(spark, data_dir, keep=("dealer_id",))
    return dimensions.dealer_inventory_summary(clean, read_table(spark, data_dir, "dealers"))


def orphan_dealer_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer ids used by listings that name no known dealer, with usage counts."""
    return dimensions.orphan_dealer_refs(raw_listings(spark, data_dir), read_table(spark, data_dir, "dealers"))


def make_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw make spelling matched to the make catalog, with its row count."""
    return dimensions.make_catalog_match(raw_listings(spark, data_dir), read_table(spark, data_dir, "make_catalog"))


def catalog_make_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, models and price figures per canonical catalog make (one row for unmatched makes)."""
    return dimensions.catalog_make_summary(clean_listings(spark, data_dir), read_table(spark, data_dir, "make_catalog"))


def price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing event feed."""
    return read_table(spark, data_dir, "price_events")


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event feed with each event once: its first delivered copy."""
    return events.dedup_events(price_events(spark, data_dir))


def listing_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status, asking price, last event time and event count per listing."""
    return events.listing_current_state(price_events(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: offered prices in event order and how often the price fell."""
    return events.listing_price_history(price_events(spark, data_dir))


def sold_time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make and model: listings sold and mean days from first sighting to sale.

    Every input is reduced to one row per listing before the joins, so the
    three sides meet on one key and the joins need no extra shuffle.
    """
    current = current_clean_listings(spark, data_dir).select("listing_id", "make_name", "model_name")
    first_seen = raw_listings(spark, data_dir).groupBy("listing_id").agg(F.min("scraped_at").alias("first_seen"))
    sold = events.sold_at(price_events(spark, data_dir))
    joined = current.join(first_seen, "listing_id").join(sold, "listing_id")
    micros = micros_between("first_seen", "sold_at").cast("decimal(38,0)")
    agg = joined.groupBy("make_name", "model_name").agg(
        F.count(F.lit(1)).alias("sold_listings"), F.sum(micros).alias("_micros")
    )
    # Summing whole microseconds is exact, so the mean does not depend on the order rows are added.
    mean_days = F.col("_micros").cast("double") / (F.col("sold_listings").cast("double") * F.lit(86_400_000_000.0))
    return agg.select("make_name", "model_name", "sold_listings", mean_days.alias("avg_days_to_sale"))


def price_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make and model: listings with offer history, how many were cut, and by how much.

    Uses each listing's offered prices from the event feed (as
    `listing_price_history`) and its make and model from its latest clean
    scrape. `drop_share` is the mean of (first price - last price) / first
    price over listings with at least two offers and a positive first price.
    Both inputs are one row per listing before the join.
    """
    history = events.listing_price_history(price_events(spark, data_dir))
    current = current_clean_listings(spark, data_dir).select("listing_id", "make_name", "model_name")
    first = F.element_at("prices", 1)
    last = F.element_at("prices", -1)
    joined = current.join(history, "listing_id")
    return joined.groupBy("make_name", "model_name").agg(
        F.count(F.lit(1)).alias("listings_with_offers"),
        F.count_if(F.col("drops") > 0).alias("listings_cut"),
        F.sum("drops").alias("price_cuts"),
        F.avg(F.when((F.size("prices") >= 2) & (first > 0), (first - last) / first)).alias("drop_share"),
    )


def dealer_rating_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whole-star dealer rating: dealers with listings, their clean listings and mean price."""
    clean = clean_listings(spark, data_dir, keep=("dealer_id",))
    return dimensions.dealer_rating_price(clean, read_table(spark, data_dir, "dealers"))


def stale_listings(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Listings the event feed still shows active whose latest scrape is `days` or more old.

    Age is measured against the newest scrape in the table, a single value
    computed first, so the result does not depend on the wall clock.
    """
    raw = raw_listings(spark, data_dir)
    newest = raw.agg(F.max("scraped_at")).scalar()
    last_seen = raw.groupBy("listing_id").agg(F.max("scraped_at").alias("last_scraped"))
    state = events.listing_current_state(price_events(spark, data_dir)).where(F.col("status") == "active")
    age = micros_between("last_scraped", newest)
    joined = state.join(last_seen, "listing_id").withColumn(
        "days_since_scrape", (age / F.lit(86_400_000_000.0))
    )
    return joined.where(F.col("days_since_scrape") >= days).select(
        "listing_id", "current_price", "last_event_time", "last_scraped", "days_since_scrape"
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings that differ only by case, outer space or Unicode form, with row counts."""
    return cities.city_spelling_variants(raw_listings(spark, data_dir))


def relisting_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change of each vehicle offered again under a new listing id."""
    return vehicles.relisting_price_change(raw_listings(spark, data_dir))


def market_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current listing's price beside the median of the same make, model and year."""
    return prices.market_price_check(current_clean_listings(spark, data_dir))


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale in the event feed with its car and the last asking price before it."""
    return prices.sales_ledger(
        deduplicated_events(spark, data_dir), raw_listings(spark, data_dir), current_clean_listings(spark, data_dir)
    )


def listing_dealer_at_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean scrape with its dealer's name, place and rating as of that time."""
    clean = clean_listings(spark, data_dir, keep=("dealer_id", "scraped_at"))
    scrapes = clean.select("listing_id", "scraped_at", "make_name", "model_name", "price", "dealer_id")
    periods = dealer_periods.dealer_periods(read_table(spark, data_dir, "dealer_changes"))
    return dealer_periods.with_dealer_state(scrapes, periods, "scraped_at")


def daily_stock_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of each make on offer at the end of every calendar day."""
    return stock.daily_stock(
        deduplicated_events(spark, data_dir), raw_listings(spark, data_dir), current_clean_listings(spark, data_dir)
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of asking prices by month, comparing only kinds of cars offered in both months."""
    return price_index.monthly_price_index(clean_listings(spark, data_dir, keep=("scraped_at",)))


def listing_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and prices of the clean listings by make, model, city and year, with all subtotals."""
    return price_cube.listing_price_cube(clean_listings(spark, data_dir))


def make_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten description words that most set each catalog make apart from all others."""
    return make_words.make_distinctive_words(current_clean_listings(spark, data_dir), read_table(spark, data_dir, "make_catalog"))


def make_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog make that each unmatched make spelling probably means."""
    return spelling.make_spelling_suggestions(raw_listings(spark, data_dir), read_table(spark, data_dir, "make_catalog"))


def mileage_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrapes that show a lower mileage than an earlier one of the same vehicle."""
    return vehicles.mileage_rollbacks(raw_listings(spark, data_dir))


def share_still_unsold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each make's listings still unsold after each number of days."""
    return survival.share_still_unsold(
        deduplicated_events(spark, data_dir), raw_listings(spark, data_dir), current_clean_listings(spark, data_dir)
    )


def word_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much dearer or cheaper cars advertised with each description word are than others."""
    return prices.word_price_premium(current_clean_listings(spark, data_dir))
