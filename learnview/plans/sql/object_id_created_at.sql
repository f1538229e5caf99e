-- Registry users dated by the Unix seconds in the first four id bytes.
SELECT lower(hex(_id)) AS _id, to_timestamp(('0x' || substr(hex(_id), 1, 8))::UBIGINT) AS created_at FROM card_users
