"""Writers: saved tables, the table store and the document index."""
