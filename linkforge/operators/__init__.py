"""DataFrame operators of the campaign-audience job and its audits."""
