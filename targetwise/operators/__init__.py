"""DataFrame operators of the targeting job."""
