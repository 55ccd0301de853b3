"""CSV drop folders: lake conversion, tolerant reads and the ingestion streams."""

import datetime as dt
import os
from marketbars.sources.drop import FolderDrop

HEADER = ("ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,StartPrice,"
          "MaxPrice,MinPrice,EndPrice,TradedVolume,NumberOfTrades\n")

# Invented lines: a quoted comma and quote, the ticker NA, an empty ticker,
# a late correction and two unparseable lines.
FILES = {
    "2022-03-01/a.csv": [
        'XS0000000001,NA,"ALPHA, ""A"" AG",Share,EUR,1,2022-03-01,8:00,10.0,10.5,9.5,10.1,100,2',
        "XS0000000001,NA,ALPHA,Share,EUR,1,2022-03-01,08:01,10.2,10.3,10.1,10.2,50,1",
        "XS0000000002,,BETA,ETF,USD,2,2022-03-01,25:00,1.0,1.0,1.0,1.0,1,1",
    ],
    "2022-03-02/a.csv": [
        "XS0000000001,NA,ALPHA,Share,EUR,1,2022-03-02,09:00,11.0,11.0,11.0,11.0,10,1",
        "XS0000000001,NA,ALPHA,Share,EUR,1,2022-02-30,09:00,11.0,11.0,11.0,11.0,10,1",
    ],
    "2022-03-02/corrections_a.csv": [
        "XS0000000001,NA,ALPHA,Share,EUR,1,2022-03-01,08:01,10.25,10.3,10.1,10.2,55,1",
    ],
    "2022-03-05/empty.csv": [],
}
OTHER = {"2022-03-01/notes.txt": "not bar data\n", "2022-03-02/b.csv.partial": HEADER + "x\n"}


def write_drop(root, files=FILES, other=OTHER, stamp=1_646_000_000):
    for i, (name, rows) in enumerate(sorted(files.items())):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(HEADER + "".join(r + "\n" for r in rows))
        os.utime(path, (stamp + 60 * i, stamp + 60 * i))
    for name, text in other.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


def test_listing_and_lines(spark, tmp_path):
    root = write_drop(str(tmp_path / "drop"))
    drop = FolderDrop(spark, root)
    paths = sorted(r.path for r in drop.listing().collect())
    assert paths == sorted(list(FILES) + list(OTHER))
    lines = drop.lines().collect()
    assert len(lines) == sum(len(v) for v in FILES.values())
    first = [r for r in lines if r.time == "8:00"][0]
    assert (first.mnemonic, first.securitydesc) == ("NA", 'ALPHA, "A" AG')
    assert [r.mnemonic for r in lines if r.isin == "XS0000000002"] == [None]
    assert len(drop.lines([dt.date(2022, 3, 2)]).collect()) == 3


def test_jobs_over_a_csv_folder_match_the_landed_lines(spark, tmp_path):
    from marketbars.plans import jobs
    from marketbars.session import scratch_dir
    from marketbars.sources.drop import LandedDrop
    from marketbars.sources.warehouse import Warehouse

    root = write_drop(str(tmp_path / "drop"))
    folder = FolderDrop(spark, root)
    landed = LandedDrop(folder.lines().persist(), folder.listing().persist())
    days = [(dt.date(2022, 3, d), "2022-03") for d in range(1, 6)]
    results = {}
    for name, drop in (("folder", folder), ("landed", landed)):
        wh = Warehouse(spark, scratch_dir(spark, f"csv-{name}"))
        statuses = jobs.backfill(wh, drop, days)
        summary = sorted(tuple(r) for r in wh.summary().collect())
        results[name] = ([s[2:] for s in statuses], summary)
    assert results["folder"] == results["landed"]
    assert [s[0] for s in results["folder"][0]] == ["loaded", "loaded", "no_data", "no_data",
                                                    "loaded"]
