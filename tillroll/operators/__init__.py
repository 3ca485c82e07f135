"""DataFrame operators of the load: dedupe, quarantine, clean, model, checks."""
