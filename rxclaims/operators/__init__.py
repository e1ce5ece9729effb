"""DataFrame-to-DataFrame operators of the claims, dispense and era jobs."""
