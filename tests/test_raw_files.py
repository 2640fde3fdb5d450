"""Raw comma-separated files: odd text comes back unchanged, and bad values stop the job."""

import datetime

import pytest

from cartwise.sources.tables import read_csv_table

HEADER = "country,customerId,isPremier,isFemale,yearOfBirth\n"


def read(spark, folder, text, name="customers"):
    folder.mkdir(exist_ok=True)
    (folder / "part.csv").write_bytes(text.encode())
    return [tuple(r) for r in read_csv_table(spark, str(folder), name).collect()]


def test_text_comes_back_unchanged(spark, tmp_path):
    texts = ["a,b", 'say "hi"', "two\nlines", "r\r\nn", " outer  ", "Åland", "", r"\N", '"', "back\\slash", "\\\"", "tab\t"]
    lines = "".join('"{}",{},0,true,1980\n'.format(t.replace('"', '""'), i) for i, t in enumerate(texts))
    got = read(spark, tmp_path / "x", HEADER + lines + ",99,1,,\n")
    assert got == [(i, True, t, 1980, False) for i, t in enumerate(texts)] + [(99, None, None, None, True)]


@pytest.mark.parametrize("row", ["x,one,0,0,1980", "x,1,maybe,0,1980", "x,1,0,0,19.5", "x,1,0,0", "x,1,0,0,1980,7"])
def test_a_value_that_does_not_fit_stops_the_job(spark, tmp_path, row):
    with pytest.raises(Exception):
        read(spark, tmp_path / "x", HEADER + "ok,1,0,0,1980\n" + row + "\n")


def test_times_and_money(spark, tmp_path):
    header = "productId,brand,productType,price,onSale,dateOnSite\n"
    got = read(spark, tmp_path / "x", header + "1,2,3,19.99,1,2025-01-02 03:04:05.678901\n2,2,3,,0,\\N\n", "products")
    assert got[0][5] == datetime.datetime(2025, 1, 2, 3, 4, 5, 678901) and str(got[0][3]) == "19.99"
    assert got[1][3] is None and got[1][5] is None
    for bad in ("1,2,3,19.999,1,\\N", "1,2,3,1,1,soon"):
        with pytest.raises(Exception, match="is not"):
            read(spark, tmp_path / "y", header + bad + "\n", "products")
