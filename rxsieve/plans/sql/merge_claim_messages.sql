SELECT * FROM claims ANTI JOIN (${version_messages}) USING (claim_id)
UNION ALL
${current_versions}
