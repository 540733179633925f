"""Quality checks, audits and reporting for pharmacy claims on Apache Spark."""
