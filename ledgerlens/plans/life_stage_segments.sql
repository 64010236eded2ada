WITH {typed_ledger},
{monthly},
{profile},
{snapshot},
{regularity},
{life_stage}
SELECT * FROM life_stage
