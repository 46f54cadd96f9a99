"""Build small source tables row by row. All names, emails and password hashes are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starforge.functions.money import MONEY_TYPE
from starforge.sources import tables
from starforge.sources.tables import SOURCE_TABLES, TIMESTAMP, SourceTable

DEFAULT_TIMESTAMP = datetime(2026, 2, 20, 12)

_MONEY = pa.decimal128(12, 2)
_MOMENT = pa.timestamp("us")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    MONEY_TYPE: _MONEY,
    TIMESTAMP: _MOMENT,
    tables.PRODUCTS.fields["tags"]: pa.list_(
        pa.struct({"tag_id": pa.int64(), "name": pa.string()})
    ),
    tables.ORDER_COUPONS.fields["coupon"]: pa.struct(
        {
            "code": pa.string(),
            "discount_type": pa.string(),
            "discount_value": _MONEY,
            "valid_from": _MOMENT,
            "valid_until": _MOMENT,
        }
    ),
}

# These defaults, with every ID and count set to 1, produce records that load without rejects.
_DEFAULT_BY_TYPE = {
    "bigint": 1,
    "int": 1,
    "string": "Text",
    MONEY_TYPE: "10.00",
    TIMESTAMP: DEFAULT_TIMESTAMP,
}
_DEFAULTS = {
    tables.USERS: {"email": "ada@example.com"},
    tables.CATEGORIES: {"parent_category_id": None},
    tables.PRODUCTS: {"tags": [{"tag_id": 1, "name": "new"}]},
    tables.ORDERS: {"status": "Shipped"},
    tables.ORDER_COUPONS: {
        "discount_applied": "1.00",
        "coupon": {
            "code": "hi",
            "discount_type": "Fixed",
            "discount_value": Decimal(1),
        },
    },
    tables.PAYMENTS: {
        "payment_method": "Wallet",
        "amount": "9.00",
        "status": "Pending",
    },
    tables.SHIPMENTS: {"status": "In_Transit"},
    tables.RETURNS: {"status": "Requested"},
}


class Shop:
    """In-memory test data for the twelve source tables."""

    def __init__(self, rows: dict[SourceTable, list[dict]] | None = None):
        self.rows = rows or {table: [] for table in SOURCE_TABLES}

    @classmethod
    def with_one_of_each(cls) -> "Shop":
        shop = cls()
        for table in SOURCE_TABLES:
            shop.add(table)
        return shop

    @classmethod
    def read(cls, folder: str | Path) -> "Shop":
        paths = {
            table: Path(folder, f"{table.name}.parquet") for table in SOURCE_TABLES
        }
        return cls(
            {table: pq.read_table(path).to_pylist() for table, path in paths.items()}
        )

    def add(self, table: SourceTable, **overrides) -> "Shop":
        row = {
            name: _DEFAULT_BY_TYPE.get(dtype) for name, dtype in table.columns.items()
        }
        row |= _DEFAULTS.get(table, {}) | overrides
        for name, dtype in table.columns.items():
            if dtype == MONEY_TYPE and row[name] is not None:
                row[name] = Decimal(row[name])
        self.rows[table].append(row)
        return self

    def as_of(self, timestamp: datetime | None) -> "Shop":
        cutoff = timestamp or datetime.max
        visible_rows = {
            table: [row for row in rows if row["polled_at"] <= cutoff]
            for table, rows in self.rows.items()
        }
        return Shop(visible_rows)

    def histories(self, table: SourceTable) -> dict[tuple, list[dict]]:
        """Group rows by key, ordered by poll time and including duplicates."""
        rows_by_key = {}
        for row in sorted(self.rows[table], key=lambda row: row["polled_at"]):
            rows_by_key.setdefault(tuple(row[name] for name in table.key), []).append(
                row
            )
        return rows_by_key

    def current(self, table: SourceTable) -> list[dict]:
        return [history[-1] for history in self.histories(table).values()]

    def arrow(self, table: SourceTable) -> pa.Table:
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
        )
        arrow_table = pa.Table.from_pylist(self.rows[table], schema)
        if table is tables.USERS:
            hashes = pa.array(["made-up-hash"] * len(arrow_table), pa.string())
            arrow_table = arrow_table.append_column("password_hash", hashes)
        return arrow_table

    def write(self, folder: Path, part_name: str = "part-0") -> str:
        """Write one Parquet part file for each table under `folder`."""
        for table in SOURCE_TABLES:
            table_folder = folder / f"{table.name}.parquet"
            table_folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(self.arrow(table), table_folder / f"{part_name}.parquet")
        return str(folder)
