"""Delimited rating lines become typed rows; lines that do not fit are kept apart."""

import datetime as dt

from tessera.plans.ratings import load_rating_lines


def test_lines_that_do_not_fit_are_kept(spark, tmp_path):
    # lines made up for the test
    lines = ["1::2::4.5::60", " 3 :: 4 ::::0", "5::6", "x::7::1::0", "8::9::1::0::9", "::9::1.0::0", "", "1::2::4.5::60"]
    (tmp_path / "ratings.txt").write_text("\n".join(lines))
    rows = [tuple(r) for r in load_rating_lines(spark, str(tmp_path)).collect()]
    good = [r for r in rows if r[4] is None]
    at = [r[3].astimezone(dt.timezone.utc).replace(tzinfo=None) for r in good]
    assert [(r[:3], t.minute) for r, t in zip(good, at)] == [((1, 2, 4.5), 1), ((3, 4, None), 0), ((1, 2, 4.5), 1)]
    assert [r for r in rows if r[4] is not None] == [(None,) * 4 + (x,) for x in lines[2:6]]


def test_no_lines(spark, tmp_path):
    (tmp_path / "ratings.txt").write_text("")
    assert load_rating_lines(spark, str(tmp_path)).count() == 0
