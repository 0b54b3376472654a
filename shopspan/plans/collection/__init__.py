"""Store data ingestion: landed pages, the permit ledger, the unified store list and snapshots."""
