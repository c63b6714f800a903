"""Document index versions, changelog publishing and replay-safe writes."""
