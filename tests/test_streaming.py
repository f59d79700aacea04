"""Laws of the incremental jobs: batching, replays and restarts change nothing."""

import pytest
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.operators import features as feat
from kilowatch.plans.ingest import convert_invoices
from kilowatch.streaming.jobs import apply_stream, feature_store, ingest_stream, signal_store
from kilowatch.streaming.store import FAN_IN, covering
from tests import fixtures
from tests.compare import assert_same


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same(got, expected):
    """Same rows up to floating-point summation order."""
    assert_same(got.toPandas(), expected.select(*got.columns).toPandas())


@pytest.fixture()
def invoices(spark):
    # The hand-made rows twice over, with the second copy's dates shifted back
    # a year so that late rows arrive after newer ones.
    base = fixtures.invoices(spark)
    late = base.withColumn("invoice_date",
                           F.regexp_replace("invoice_date", "^2020", "2019"))
    return base.unionByName(late).withColumn("_seq", F.monotonically_increasing_id())


def _full(invoices):
    return feat.invoice_features(invoices.drop("_seq"))


@pytest.mark.parametrize("batch_rows", [5, 100])
def test_store_equals_full_rebuild_for_any_batch_size(spark, scratch, invoices, batch_rows, monkeypatch):
    monkeypatch.setattr("kilowatch.streaming.store.FAN_IN", 2)  # merges states of merged states already
    store = feature_store(spark, scratch + "/store")
    ordered = [r for r in invoices.orderBy("_seq").collect()]
    for i in range(0, len(ordered), batch_rows):
        chunk = spark.createDataFrame(ordered[i:i + batch_rows], invoices.schema).drop("_seq")
        store.apply(chunk, i // batch_rows)
    _same(store.table().select(*feat.KEYS, *feat.INVOICE_FEATURES), _full(invoices))


def test_states_to_read_cover_every_batch_once():
    for last in [*range(0, 300), 4096, 70_001]:
        parts = covering(last)
        held = sorted((end - FAN_IN ** level + 1, end) for level, end in parts)
        assert [start for start, _ in held] == [1, *(end + 1 for _, end in held[:-1])][:len(held)]
        assert (held[-1][1] if held else 0) == last and len(parts) <= 15 * 5


def test_deviations_of_equal_values_stay_zero_across_batches(spark, scratch):
    store = feature_store(spark, scratch + "/store")
    base = fixtures.invoices(spark).where("client_id = 'c1'").limit(1).withColumn("invoice_date", F.lit("2020-01-01"))
    steady = base.withColumns({"months_number": F.lit(3).cast(base.schema["months_number"].dataType),
                               "consommation_level_1": F.lit(1_000_000_000).cast("bigint")})
    for batch in range(3):
        store.apply(steady.union(steady) if batch else steady, batch)
    (row,) = store.table().collect()
    assert row["total_consumption_std"] == 0 and row["consumption_per_month_std"] < 1e-6


def test_replayed_batch_changes_nothing(spark, scratch, invoices):
    store = feature_store(spark, scratch + "/store")
    batch = invoices.drop("_seq")
    store.apply(batch, 0)
    before = _rows(store.table())
    store.apply(batch, 0)
    assert _rows(store.table()) == before


def _land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order, one folder per file."""
    rows = df.orderBy("_seq").drop("_seq").collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i * size:(i + 1) * size], df.drop("_seq").schema)
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def _stream(spark, folder):
    schema = fixtures.invoices(spark).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_stream_with_restart_equals_batch(spark, scratch, invoices):
    landing = scratch + "/landing"
    first = invoices.where(F.col("_seq") % 2 == 0)
    second = invoices.where(F.col("_seq") % 2 == 1)
    _land(spark, first, landing + "/a", 3)
    store = feature_store(spark, scratch + "/store")
    apply_stream(_stream(spark, landing), store, scratch + "/checkpoint")
    # A stop, then more files arrive; the query resumes from its checkpoint.
    _land(spark, second, landing + "/b", 2)
    apply_stream(_stream(spark, landing), store, scratch + "/checkpoint")
    apply_stream(_stream(spark, landing), store, scratch + "/checkpoint")
    _same(store.table().select(*feat.KEYS, *feat.INVOICE_FEATURES), _full(invoices))


def test_meter_signals_store(spark, scratch, invoices):
    store = signal_store(spark, scratch + "/store")
    raw = invoices.drop("dataset")
    store.apply(raw.where(F.col("_seq") < 5).drop("_seq"), 0)
    store.apply(raw.where(F.col("_seq") >= 5).drop("_seq"), 1)
    got = {r["client_id"]: r for r in store.table().collect()}
    c1 = got["c1"]
    assert (c1["counter_number_nunique"], c1["counter_code_nunique"]) == (2, 2)
    assert c1["invoice_count"] == 8 and str(c1["first_invoice_date"]) == "2019-01-01"
    assert "orphan" in got and None not in got


def test_stream_ingest_is_exactly_once(spark, scratch, invoices):
    landing = scratch + "/landing"
    _land(spark, invoices, landing, 3)
    root = scratch + "/ingest"
    ingest_stream(_stream(spark, landing), root)
    ingest_stream(_stream(spark, landing), root)
    clean = spark.read.parquet(root + "/clean")
    quarantine = spark.read.parquet(root + "/quarantine")
    expected = convert_invoices(invoices.drop("_seq"))
    _same(clean.select(*expected.columns), expected)
    assert clean.count() + quarantine.count() == invoices.count()
    assert {r["reason"] for r in quarantine.collect()} == {"missing client_id"}


def test_batches_cover_every_row_once_and_keep_their_names(spark, scratch):
    from kilowatch.streaming.jobs import identified_batches
    path = scratch + "/t"
    spark.range(0, 23).coalesce(1).write.parquet(path + "/a")
    spark.range(100, 111).coalesce(1).write.parquet(path + "/b")
    batches = identified_batches(spark, [("train", path + "/*")], "id long", 5)
    names = {b for b, _ in batches}
    assert len(names) == len(batches) == 5 + 3
    seen = sorted(r["id"] for _, b in batches for r in b.collect())
    assert seen == list(range(0, 23)) + list(range(100, 111))
    spark.range(50, 53).coalesce(1).write.parquet(path + "/a0")
    assert names < {b for b, _ in identified_batches(spark, [("train", path + "/*")], "id long", 5)}


def test_refresh_takes_new_batches_together(spark, scratch, invoices):
    from kilowatch.sources.tables import table_path
    from kilowatch.streaming.jobs import refresh_invoice_features
    from kilowatch.session import job_dir
    rows, data = invoices.drop("_seq", "dataset"), scratch + "/data"
    for name in ("invoice_train", "invoice_test"):
        rows.repartition(3).write.parquet(table_path(data, name))
    got = refresh_invoice_features(spark, data, batch_rows=2)
    log = spark.read.parquet(job_dir(spark, data, "invoice_feature_state", "batch_rows=2") + "/applied")
    assert log.count() == log.select("batch").distinct().count() > 6 and log.select("sequence").distinct().count() == 1
    whole = rows.withColumn("dataset", F.lit("train")).union(rows.withColumn("dataset", F.lit("test")))
    _same(got, feat.invoice_features(whole).select(*got.columns))


def test_small_files_share_a_micro_batch(spark, scratch):
    from kilowatch.streaming.jobs import stream_table
    fixtures.scores(spark).repartition(4).write.parquet(scratch + "/data/client_scores.parquet")
    sizes = []
    query = (stream_table(spark, scratch + "/data", "client_scores").writeStream
             .foreachBatch(lambda rows, number: sizes.append(rows.count())).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sizes == [len(fixtures.SCORE_ROWS)]


def test_refresh_after_a_new_file_equals_full_rebuild(spark, scratch, invoices):
    from kilowatch.streaming.jobs import refresh_invoice_features
    rows = invoices.drop("_seq", "dataset")
    train = scratch + "/data/invoice_train.parquet"
    rows.where("client_id is null or client_id <> 'c1'").coalesce(1).write.parquet(train)
    rows.limit(3).coalesce(1).write.parquet(scratch + "/data/invoice_test.parquet")
    refresh_invoice_features(spark, scratch + "/data")
    rows.where("client_id = 'c1'").coalesce(1).write.mode("append").parquet(train)
    whole = (spark.read.parquet(train).withColumn("dataset", F.lit("train"))
             .unionByName(spark.read.parquet(scratch + "/data/invoice_test.parquet").withColumn("dataset", F.lit("test"))))
    for _ in range(2):  # the second run finds nothing new
        got = refresh_invoice_features(spark, scratch + "/data")
        _same(got, feat.invoice_features(whole).select(*got.columns))


def test_a_batch_stopped_before_its_log_entry_is_repeated(spark, scratch, invoices):
    store = feature_store(spark, scratch + "/store")
    rows = invoices.drop("_seq")
    store.apply(rows.where("client_id = 'c1'"), "first")
    log = store._applied().collect()
    broken = feature_store(spark, scratch + "/store")
    broken._applied = lambda: spark.createDataFrame(log, "batch string, sequence long")
    path, type(broken).log_path = type(broken).log_path, property(lambda self: scratch + "/lost-log")
    try:
        broken.apply(rows.where("client_id <> 'c1'"), "second")  # its log entry goes astray
    finally:
        type(broken).log_path = path
    store.apply(rows.where("client_id <> 'c1'"), "second")
    _same(store.table().select(*feat.KEYS, *feat.INVOICE_FEATURES), _full(invoices))


def test_stream_table_reads_a_folder_table(spark, scratch):
    from kilowatch.streaming.jobs import stream_table
    folder = scratch + "/data"
    fixtures.scores(spark).repartition(3).write.parquet(folder + "/client_scores.parquet")
    stream = stream_table(spark, folder, "client_scores")
    q = (stream.writeStream.format("memory").queryName("scores_folder")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("scores_folder").count() == len(fixtures.SCORE_ROWS)


def test_risk_tier_stream_appends_each_client_once(spark, scratch):
    from kilowatch.streaming.jobs import stream_risk_tiers
    folder = scratch + "/data"
    all_scores = fixtures.scores(spark)
    first = all_scores.where(F.col("client_id") < "s5")
    first.coalesce(1).write.parquet(folder + "/client_scores.parquet/part=1")
    assert stream_risk_tiers(spark, folder).count() == 4
    # A stop, then the rest of the scores arrive as a new file.
    all_scores.subtract(first).coalesce(1).write.parquet(folder + "/client_scores.parquet/part=2")
    got = stream_risk_tiers(spark, folder)
    again = stream_risk_tiers(spark, folder)
    assert got.count() == again.count() == 8
    assert got.select("client_id").distinct().count() == 8


def test_meter_alerts_are_raised_once_across_stops(spark, scratch):
    from kilowatch.streaming.jobs import stream_meter_alerts
    folder = scratch + "/data"
    row = lambda client, meter, code, day="2020-01-01": (client, day, 11, meter, "0", code, 6, 1.0, 1, 0, 0, 0, 0, 1, 4, "GAZ")
    spark.createDataFrame([("w", None, 0.5), ("v", 0.0, 0.31), ("low", None, 0.3), ("high", None, 0.51)],
                          schemas.CLIENT_SCORES).write.parquet(folder + "/client_scores.parquet")
    batches = [[row("w", 1, 5), row("w", 0, 5), row("v", 7, 5), row("low", 1, 1), row("low", 2, 2)],
               [row("w", 1, 10), row("w", 1, 5), row("high", 1, 1), row("high", 2, 2), row(None, 3, 3)],
               [row("w", 2, 25, "1999-12-31"), row("v", 7, 5), row("v", 0, 5, "not a date")]]
    spark.createDataFrame(batches[0][:1], schemas.INVOICE).write.parquet(folder + "/invoice_test.parquet/part=0")
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, schemas.INVOICE).coalesce(1).write.parquet(folder + f"/invoice_train.parquet/part={number}")
        got = {tuple(r) for r in stream_meter_alerts(spark, folder).collect()}
    expected = {("w", "code", 2, 10, 0.5), ("w", "code", 3, 25, 0.5), ("w", "meter", 2, 2, 0.5)}
    assert got == expected
    again = stream_meter_alerts(spark, folder).collect()
    assert len(again) == 3 and {tuple(r) for r in again} == expected
