"""Connectors: feed landing areas, CSV backups, dated snapshots and parallel key-range scans."""
