"""Change data capture: broker message decoding, change log auditing and table replication."""
