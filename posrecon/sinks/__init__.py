"""Writers of typed feed tables and of dated reports."""
