WITH {typed_ledger},
{monthly},
{snapshot}
SELECT * FROM snapshot
