"""The end-to-end pipeline from raw records to dashboards, with replication to an external database."""
