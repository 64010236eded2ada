WITH {typed_ledger},
{monthly},
{stress_signals},
{stress}
SELECT * FROM stress
