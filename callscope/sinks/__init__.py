"""Writers: database tables (Spark catalog or JDBC) and append-only CSV datasets."""
