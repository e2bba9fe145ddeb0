"""Folder layout of the lake that the jobs share."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths under one lake root; catalog databases live beside the tables.

    `prefix` goes before the names of its catalog databases. Lakes that share a catalog need different ones.
    """

    root: str
    prefix: str = ""

    def named(self, database: str, table: str | None = None) -> str:
        """The catalog's name of one of the lake's databases or tables, such as `raw.orders`."""
        return self.prefix + (database if table is None else f"{database}.{table}")

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def landing(self, table: str) -> str:
        return f"{self.root}/landing/{table}"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def audit(self, name: str) -> str:
        return f"{self.root}/audit/{name}"

    def database(self, name: str) -> str:
        return f"{self.root}/db/{name}.db"

    def table(self, database: str, name: str) -> str:
        return f"{self.root}/db/{database}.db/{name}"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched/orders"

    @property
    def orphan_log(self) -> str:
        return f"{self.root}/raw/orphaned_order_items"

    def serving(self, name: str) -> str:
        return f"{self.root}/serving/{name}"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def run_marker(self) -> str:
        return f"{self.root}/_batch_running"

    def marts(self, name: str) -> str:
        return f"{self.root}/marts/{name}"
