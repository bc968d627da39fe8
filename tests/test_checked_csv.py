"""Broken CSV records are set aside with their text; their neighbours stay exact."""

from __future__ import annotations

import os

from leaselens.sources.checked_csv import read_checked_csv

# Made-up records: quotes with commas, line breaks and doubled quotes, good and broken in turn.
GOOD = '1,2000,12,1,1.0,700,"Ground, Floor",1/2/2022,"[\'a\', \'b\']",http://a.example/, 7,"3\n","""1 month, free""",2022-01-01,0.1,x1'
SURPLUS = '2,2100,12,1,1.0,700,"5 ""x"", y\nz",1/2/2022,,http://a.example/, 7,3,,2022-01-01,0.1,x2,more'
MISSING = '3,2200,12,"a, b\n"'
NAMES = "line_no,Price,lease_term,beds,baths,sq.ft,floor,move_in_date,amenity,url,building_id,unit_id,special_offer,day_recorded,est_vacancy,unique_id"


def test_broken_records_keep_their_text(spark, scratch_dir):
    for header in (True, False):
        path = os.path.join(scratch_dir, str(header))
        os.makedirs(path)
        for i, records in enumerate(([GOOD, SURPLUS, GOOD, MISSING, MISSING, GOOD], [SURPLUS, GOOD], [])):
            with open(f"{path}/part-{i}.csv", "w") as file:
                file.write("".join(r + "\n" for r in ([NAMES] if header else []) + records))
        records = read_checked_csv(spark, path, header)
        rows = records.collect()
        assert sorted((r.line_no, r.accepted, r.problem, r.rejected_text) for r in rows if not r.accepted) == [
            (2, False, "surplus", SURPLUS)] * 2 + [(3, False, "missing", MISSING)] * 2
        good = [r for r in rows if r.accepted]
        assert len(good) == 4 and all(r == good[0] for r in good)
        r = good[0]
        assert (r.price, r.floor, r.amenity, r.building_id, r.unit_id, r.special_offer, r.unique_id, r.problem) == (
            2000, "Ground, Floor", ["a", "b"], " 7", "3\n", '"1 month, free"', "x1", None)
        assert all(r.price is None and r.url is None for r in rows if not r.accepted)
        assert len(records.filter("NOT accepted").select("line_no").collect()) == 4
