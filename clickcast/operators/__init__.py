"""DataFrame operators: tags, ranking, dictionaries, features, metrics, row ids."""
