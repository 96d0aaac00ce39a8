"""Written extracts, read back from their files (all values made up for the tests)."""

from stockwise.sources import extracts


def test_interface_extract_has_the_file_layout(spark, tmp_path):
    rows = spark.createDataFrame(
        [(11, 5, "IT7", 101, "RAW MTL", ["01", "", "13921"], "P1", 2), (12, 5, "IT8", 101, None, None, None, 1)],
        "source_header_id bigint, type_id bigint, item_segment1 string, org_id bigint, subinventory string, "
        "account_segments array<string>, pallet string, request_id bigint")
    path = extracts.write_csv(extracts.interface_error_extract(rows, 1), str(tmp_path / "interface"), quote_all=True)
    read = spark.read.option("header", True).csv(path)
    assert read.columns[:3] == ["error_explanation", "error_code", "transaction_interface_id"]
    assert read.columns[-1] == "legacy_pallet_num" and len(read.columns) == 47
    row, = read.fillna("").collect()
    filled = {k: v for k, v in row.asDict().items() if v}
    assert filled == {"source_header_id": "11", "transaction_type_id": "5", "item_segment1": "IT7",
                      "organization_id": "101", "subinventory_code": "RAW MTL", "dsp_segment1": "01",
                      "dsp_segment3": "13921", "dst_segment1": "01", "dst_segment3": "13921", "legacy_pallet_num": "P1"}


def test_staging_extract_keeps_every_column(spark):
    stage = spark.createDataFrame([(1, " error", "no org", "x"), (2, "NEW", None, "y")],
                                  "source_header_id bigint, status_flag string, error_description string, extra string")
    out = extracts.staging_error_extract(stage)
    assert out.columns == ["status_flag", "error_description", "source_header_id", "extra"]
    assert [tuple(r) for r in out.collect()] == [(" error", "no org", "1", "x")]
