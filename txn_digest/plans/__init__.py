"""Jobs taking a session and a folder of landed tables, with reference SQL
beside them."""
