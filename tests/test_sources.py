"""Delimited parsing, seeds, schema conformance and the union of extracts.

Every file here is made up for the test in a fresh temporary folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from kerbside.schemas import CAR

HEADER = "\ufeff" + ";".join(CAR.columns)


def _write(folder, name, lines):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    return path


def _land(folder, year, members):
    """An archive of made-up road readings, one line per hour given."""
    import zipfile
    header = "iu_ac;libelle;t_1h;q;k;etat_trafic;iu_nd_amont;libelle_nd_amont;iu_nd_aval;libelle_nd_aval;etat_barre;date_debut;date_fin;geo_point_2d;geo_shape"
    with zipfile.ZipFile(folder / f"opendata_txt_{year}.zip", "w") as archive:
        for stem, hours in members.items():
            lines = [header] + [f"1;Rue;{year}-01-01T{h:02}:00:00+01:00;1;2;Fluide;a;b;c;d;Ouvert;;;;" for h in hours]
            archive.writestr(f"trafic_capteurs_{stem}.txt", "\n".join(lines))


def test_extracts_of_unknown_age_are_an_error(spark):
    import pytest
    from kerbside.operators.current import newest_extract_rows
    rows = spark.createDataFrame([("a", 1, "monthly_2024-01"), ("b", 2, "special")], "k string, v int, extract string")
    with pytest.raises(Exception, match="unknown age: special"):
        newest_extract_rows(rows, ["k"]).collect()
    with pytest.raises(Exception, match="unknown age: special"):
        newest_extract_rows(rows, ["k"], order=["monthly_2024-01"]).collect()
