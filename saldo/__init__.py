"""Bank-ledger loading, daily marts and regulatory reporting on Apache Spark."""

from saldo.periods import Period
from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Warehouse"]
