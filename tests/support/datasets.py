"""Small test datasets. All accounts, transfers and corrupted values are synthetic."""

import random
from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskweave.network.model import RiskModel
from riskweave.operators.blocks import BLOCK_BYTES_SETTING
from riskweave.operators.features import LEADING_FEATURES, TRAILING_FEATURES
from riskweave.operators.skew import TASK_ROWS_SETTING

STRESS_SETTINGS = {
    TASK_ROWS_SETTING: "10",
    BLOCK_BYTES_SETTING: "150000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_FLOATS = pa.list_(pa.float32())
SCHEMAS = {
    "transfers": {
        "txn_id": _LONG,
        "from_acct": _TEXT,
        "to_acct": _TEXT,
        "txn_amt": _DOUBLE,
        "txn_date": _TEXT,
        "txn_time": _TEXT,
        "channel_type": _TEXT,
    },
    "transfer_files": {"file_id": _LONG, "csv_text": _TEXT},
    "registrations": {
        "from_acct": _TEXT,
        "to_acct": _TEXT,
        "start_date": _TEXT,
        "end_date": _TEXT,
    },
    "alerts": {"acct": _TEXT},
    "dated_alerts": {"alert_id": _LONG, "acct": _TEXT, "alert_date": _TEXT},
    "targets": {"row_id": _LONG, "acct": _TEXT},
    "saved_features": {"acct": _TEXT, "features": _FLOATS},
    "saved_scaler": {
        "feature_name": _TEXT,
        "feature_pos": _LONG,
        "mean_value": _DOUBLE,
        "scale_value": _DOUBLE,
    },
    "saved_model": {
        "tensor_name": _TEXT,
        "shape": pa.list_(pa.int32()),
        "weights": _FLOATS,
    },
}

HUB = "000hub"
EDGE_CASE_IDS = [
    "007",
    "7",
    " 7",
    "7 ",
    "abc",
    "ABC",
    'a,"b"',
    "back\\slash",
    "#1",
    "錢包",
    "\uff5e",
    "\U0001f4b0",
    "x" * 1500,
]
EDGE_CASE_AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    -float("inf"),
    0.0,
    -2000.0,
    -17.5,
    1000.0,
    1000.5,
]
EDGE_CASE_DATES = [
    None,
    "2024-02-30",
    "17/03/2024",
    "2024-1-05",
    " 2024-01-05",
    "2024-01-05 ",
    "2024-01-05T00",
    "0000-01-01",
]
EDGE_CASE_TIMES = [
    None,
    "24:00:00",
    "03:15",
    "1:60:0",
    "001:00:00",
    " 1:00:00",
    "٣:00:00",
    "5:3:2",
    "0:0:0",
    "06:00:00",
]
EDGE_CASE_BOUNDS = [
    None,
    "-40",
    "0",
    "12.7",
    "-0.9",
    " 9 ",
    "1e1",
    "+5.",
    ".5e2",
    "999",
    "99999999999",
    "1e18",
    "open",
    "1d",
]
CHANNELS = ["web", "web ", "atm", "ATM", "e.wallet", "it's", "櫃檯", None]

_HEADER = "from_acct,to_acct,txn_amt,txn_date,txn_time,channel_type"
DELIVERED_FILES = [
    None,
    "",
    _HEADER,
    f"\ufeff{_HEADER}\r\n007,7, 1e3 ,2024-01-01,1:2:3,web\r\n\r\n007,7, 1e3 ,2024-01-01,1:2:3,web\r\n",
    f'{_HEADER}\n"a,""b"""," 7","1,250.00",,,\n,7,pending,x,y,z\n"",7,1e999,x,y,z\n'
    '7,8,NaN,x,y,"open\n7,8\n7,8,1,x,y,z,\n ',
    'memo,to_acct,"from_acct",txn_amt,txn_date,txn_time,channel_type\n"say ""hi"", ok",b,5" disk,-.5,d,t,"w"eb',
    "from_acct,to_acct,txn_date,txn_time,channel_type\na,b,d,t,c\n",
    f"{_HEADER},to_acct\na,b,1,d,t,c,b\n",
    f"\n{_HEADER}\n",
    f'{_HEADER}\n"{"ab" * 30_000}","{chr(34) * 20_000}",1,d,t,c',
]


@dataclass(frozen=True)
class DataSet:
    """A folder of Parquet tables, read without Spark."""

    folder: str

    def rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def sql(self, query):
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                if path.stem in query:
                    connection.register(path.stem, pq.read_table(path))
            return connection.sql(query).to_arrow_table()

    def pairs(self):
        """Return (sender, receiver) for each transfer where both accounts are non-null."""
        account_pairs = (
            (row["from_acct"], row["to_acct"]) for row in self.rows("transfers")
        )
        return [pair for pair in account_pairs if None not in pair]

    def alerted(self):
        return {row["acct"] for row in self.rows("alerts")} - {None}


def make_arrow_table(table_name, rows):
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame with an input table's schema, padding short rows with nulls."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def raw_transfers(spark, rows):
    """Create a transfers DataFrame, prepending a sequential ``txn_id`` starting at 1."""
    return make_dataframe(
        spark, "transfers", [(txn_id, *row) for txn_id, row in enumerate(rows, start=1)]
    )


def write_tables(folder, tables):
    """Write each table as three Parquet files so that it is read as multiple partitions."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(name, rows[part::3]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return DataSet(str(folder))


def without_transfers(tables):
    return tables | {"transfers": [], "transfer_files": []}


def make_edge_case_tables(seed=1):
    """Generate all tables, with edge cases in every column and a hub that sends a third of the transfers."""
    rng = random.Random(seed)
    accounts = [HUB, *EDGE_CASE_IDS, *(f"{i:04d}" for i in range(110))]
    transfers = _make_edge_case_transfers(rng, accounts)
    active_accounts = sorted({acct for row in transfers for acct in row[1:3]} - {None})

    def sample_bound():
        return (
            rng.choice(EDGE_CASE_BOUNDS)
            if rng.random() < 0.4
            else str(rng.randint(1, 150))
        )

    pairs = [row[1:3] for row in rng.sample(transfers, 150)] + [
        ("ghost", "0001"),
        (None, "0001"),
        ("0002", "0002"),
    ]
    registrations = [
        (*pair, sample_bound(), sample_bound())
        for pair in pairs
        if pair != (HUB, "007")
    ]
    registrations += [
        (HUB, "007", str(day), str(day + rng.randint(-1, 3)))
        for day in range(1, 150, 3)
    ]

    channel_features = [
        f"channel_{name}_sum" for name in ("atm", "it's", "telex", "web ")
    ]
    feature_names = [*LEADING_FEATURES, *channel_features, *TRAILING_FEATURES]
    alerted = [*rng.sample(accounts[1:], 30), "chain-00"]
    return {
        "transfers": rng.sample(transfers, len(transfers)),
        "transfer_files": [(10 * i, text) for i, text in enumerate(DELIVERED_FILES)],
        "registrations": registrations + registrations[:10],
        "alerts": [(acct,) for acct in [*alerted, *alerted[:5], None, None, "ghost"]],
        "dated_alerts": [],
        "targets": [
            (3 * i, acct)
            for i, acct in enumerate(
                [*rng.sample(active_accounts, 60), *[HUB] * 30, None, "ghost"]
            )
        ],
        "saved_features": _make_edge_case_vectors(
            seed, [*active_accounts, "idle-1", "idle-2"], alerted, len(feature_names)
        ),
        "saved_scaler": [
            (name, pos, rng.uniform(-5, 5), rng.uniform(1, 900))
            for pos, name in enumerate(feature_names)
        ][::-1],
        "saved_model": _make_small_model_weights(seed, len(feature_names)),
    }


def _make_edge_case_transfers(rng, accounts):
    def make_transfer(sender, receiver):
        def maybe_inject_edge_case(edge_cases, default):
            return rng.choice(edge_cases) if rng.random() < 0.15 else default

        day = date(2023, 12, 20) + timedelta(rng.randrange(140))
        time = f"{rng.randrange(24):02d}:{rng.choice([0, 30]):02d}:00"
        amount = maybe_inject_edge_case(
            EDGE_CASE_AMOUNTS, round(rng.lognormvariate(6, 2), 2)
        )
        date_and_time = maybe_inject_edge_case(
            EDGE_CASE_DATES, str(day)
        ), maybe_inject_edge_case(EDGE_CASE_TIMES, time)
        return sender, receiver, amount, *date_and_time, rng.choice(CHANNELS)

    rows = [
        make_transfer(rng.choice(accounts[:80]), rng.choice(accounts))
        for _ in range(350)
    ]
    rows += [
        make_transfer(HUB, rng.choice(["007", rng.choice(accounts)]))
        for _ in range(220)
    ]
    rows += [make_transfer(f"chain-{i:02d}", f"chain-{i + 1:02d}") for i in range(11)]
    rows += [
        make_transfer("loner", "loner"),
        make_transfer("far", "away"),
        make_transfer("0001", None),
        make_transfer(None, None),
    ]
    rows += [
        (None, "0001", 5.0, "2001-01-01", "1:1:1", "fax"),
        ("blank", "0003", None, None, None, None),
    ]
    rows += [
        ("steady", "0004", 0.1, f"2024-01-0{day}", "12:00:00", "web")
        for day in (1, 2, 2, 3, 5, 7, 9)
    ]
    rows += [
        ("one-day", "0005", amount, "2024-02-29", "3:00:00", "atm")
        for amount in (0.1, 70.7, 3000.0)
    ]
    rows += [
        ("balanced", "0006", amount, "2024-03-01", "4:00:00", "atm")
        for amount in (-250.0, 250.0)
    ]
    rows += rows[:15]
    rng.shuffle(rows)
    return [(7 * i - 50, *row) for i, row in enumerate(rows)]


def _make_edge_case_vectors(seed, accounts, alerted, num_features):
    """Generate feature vectors with ties, a constant feature and duplicates, skipping every ninth account."""
    values = np.random.default_rng(seed).normal(size=(len(accounts), num_features))
    values[:, :8] += 1.5 * np.isin(accounts, alerted)[:, None]
    values[:, 1], values[:, 2] = values[:, 1].round(), 0.1
    values[20:30] = values[20]
    return [
        (acct, row.tolist())
        for i, (acct, row) in enumerate(zip(accounts, values))
        if i % 9 != 8
    ]


def _make_small_model_weights(seed, num_features):
    rng = np.random.default_rng(seed)
    tensors = RiskModel.random(num_features, hidden_width=6, seed=seed).tensors
    perturbed = {
        name: tensor + rng.uniform(-0.4, 0.4, tensor.shape)
        for name, tensor in tensors.items()
    }
    # This bias makes the model flag just under half of the accounts.
    perturbed["conv3.bias"] = np.array([0.0, 3.0])
    return [
        (name, tensor.shape, tensor.ravel().tolist())
        for name, tensor in perturbed.items()
    ]
