"""Where alerts go: webhook payloads, the outbox, delivery receipts, the alert log."""
