import csv
from datetime import datetime

import pytest
from meterwatch.sources.meter_files import load_meter_files
from tests.samples import write_files

# Synthetic exports, intentionally malformed.
EXPORTS = {
    "plain.csv": (
        "timestamp,building_id,electricity,note,logger\n"
        '03-02-2024 05:00, hall ,1.5,"valve ""B"", open",7\n'
        "\n"
        'junk,"NA",ERR,,-8\n'
        "2024-02-03,short\n"
        "2024-02-03,long,1,x,9,surplus\n"
        '2024-02-03,"open,1\n'
    ),
    "copy [1] 50%+.csv": "\ufeff\r\n\r\ngas,timestamp,gas,Electricity\r\n 2e1 ,1/2/2024,3,4\r\n",
    "long.csv": "electricity,timestamp\n"
    + "".join(f"{n},2024-02-03\n\n" for n in range(300)),
    "repeats.csv": "timestamp,electricity\ntimestamp,electricity\n \n2024-02-03,1",
    "header only.csv": "\ufefftimestamp,electricity\n",
    "_b.csv": "timestamp,electricity\n2024-02-03,1\n",
    ".c.csv": "timestamp,electricity\n2024-02-03,2\n",
    "_old/d.csv": "timestamp,electricity\n2024-02-03,3\n",
    "at 05:00.csv": "timestamp,electricity\n2024-02-03,4\n",
    "blank.csv": "\n\n",
    "empty.csv": "",
    "upper.CSV": "timestamp,electricity\n2024-02-03,1\n",
    "notes.txt": "not a table",
    "year=2023/old.csv": "timestamp,electricity\n2023-02-03,1\n",
}


@pytest.fixture(params=["whole files", "files in splits"])
def any_file_size(request, set_limits):
    if request.param == "files in splits":
        set_limits(wholeFileBytes=1)


def test_wide_files_deduplicate_to_last_delivered_value(spark, tmp_path, any_file_size):
    files = {
        "d1/gas.csv": "timestamp,A,B\n01-01-2025 00:00,1,2\n01-01-2025 01:00,3,\njunk,4,5\n",
        "d2/gas.csv": "timestamp,B,A,A\n2025-01-01,6,7,8\n2025-01-01,ERR,9,10,11\n",
        "_c/.d/water.csv": "timestamp,A\n2025-01-01 01:00, 12 \n",
        "d2/compressed_air.csv": "timestamp,C\n2025-01-01,13\n",
    }
    loaded_df = load_meter_files(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert sorted(loaded_df.select("building_id", "ts", "gas", "water").collect()) == [
        ("A", datetime(2025, 1, 1, 0), 10, None),
        ("A", datetime(2025, 1, 1, 1), 3, 12),
        ("B", datetime(2025, 1, 1, 0), 6, None),
    ]
    quarantined_rows = spark.read.parquet(f"{tmp_path}/out/quarantine/lines").collect()
    assert quarantined_rows == [("d1/gas.csv", 4, "unreadable_time", "junk,4,5")]
