from panelkit.sources.tables import read_csv, write_csv


def test_csv_round_trip_with_bom_quotes_and_gaps(spark, tmp_path):
    # Made-up rows: a byte-order mark, a quoted comma, a quoted line break and an
    # empty field.
    src = tmp_path / "in.csv"
    src.write_text('\ufeffstate,beds,note\n'
                   '"Alpha, North",12,plain\n'
                   'Beta,,"two\nlines"\n'
                   'Gamma,7,\n', encoding="utf-8")
    df = read_csv(spark, str(src))
    assert df.columns == ["state", "beds", "note"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("Alpha, North", 12, "plain"), ("Beta", None, "two\nlines"),
                    ("Gamma", 7, None)]
    out = str(tmp_path / "out")
    write_csv(df, out)
    again = read_csv(spark, out, schema="state string, beds int, note string")
    assert sorted(tuple(r) for r in again.collect()) == rows
