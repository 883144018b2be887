"""Table operators over event, gazetteer and IP-block frames."""
