"""Writers for lake tables, extracts, plain files, the catalog and the serving database."""
