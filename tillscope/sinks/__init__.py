"""Writers for catalog tables, exports, order messages and incremental job state."""
